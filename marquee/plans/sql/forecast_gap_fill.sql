-- For each day and city without a forecast, the periods of the nearest city with one.
WITH periods AS (
  SELECT city, fetched_at, unnest(forecasts) AS p FROM forecast_records
), clean AS (
  SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS name,
         DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS snapshot_date, fetched_at,
         CASE WHEN regexp_matches(regexp_extract(p.startTime, '^[^T ]*'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN TRY_CAST(regexp_extract(p.startTime, '^[^T ]*') AS DATE) END AS start_date,
         p.isDaytime AS is_daytime, p.temperature AS temperature, p.shortForecast AS short_forecast
  FROM periods
), grid AS (
  SELECT city, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS name, radians(latitude) AS lat, radians(longitude) AS lon
  FROM city_grid
), lenders AS (
  SELECT DISTINCT snapshot_date, grid.* FROM grid JOIN clean USING (name)
), borrowers AS (
  SELECT d.snapshot_date, grid.* FROM grid, (SELECT DISTINCT snapshot_date FROM lenders) d
  WHERE NOT EXISTS (SELECT 1 FROM lenders l WHERE l.snapshot_date = d.snapshot_date AND l.city = grid.city)
), distances AS (
  SELECT b.snapshot_date, b.city, l.city AS source_city, l.name,
         2 * 6371 * asin(least(1, sqrt(pow(sin((l.lat - b.lat) / 2), 2) + cos(b.lat) * cos(l.lat) * pow(sin((l.lon - b.lon) / 2), 2)))) AS distance_km
  FROM borrowers b JOIN lenders l USING (snapshot_date)
), nearest AS (
  SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY snapshot_date, city ORDER BY distance_km, source_city) = 1
)
SELECT snapshot_date, city, source_city, distance_km, fetched_at, start_date, is_daytime, temperature, short_forecast
FROM nearest JOIN clean USING (snapshot_date, name)
