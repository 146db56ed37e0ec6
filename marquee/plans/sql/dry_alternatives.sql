-- For each event with precipitation in its forecast, the nearest dry event of its date and kind.
WITH listings AS (
  SELECT
    coalesce(description, 'No description provided.') AS description,
    id, info, name, pleaseNote AS please_note, url,
    _embedded.venues[1].name AS venue_name,
    _embedded.venues[1].city.name AS city,
    _embedded.venues[1].postalCode AS zip_code,
    CASE WHEN regexp_matches(dates.start.localDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN TRY_CAST(dates.start.localDate AS DATE) END AS start_date,
    dates.start.localTime AS start_time,
    classifications[1].segment.name AS event_type,
    classifications[1].genre.name AS genre,
    classifications[1].subGenre.name AS sub_genre,
    priceRanges[1].min AS min_ticket_price,
    priceRanges[1].max AS max_ticket_price,
    request_id, market, country, page, fetched_at, landed_at,
    DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS snapshot_date
  FROM listing_records
  WHERE test = false
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC, request_id DESC, page DESC,
      description DESC NULLS LAST, info DESC NULLS LAST, name DESC NULLS LAST, please_note DESC NULLS LAST, url DESC NULLS LAST, venue_name DESC NULLS LAST, city DESC NULLS LAST, zip_code DESC NULLS LAST, start_date DESC NULLS LAST, start_time DESC NULLS LAST, event_type DESC NULLS LAST, genre DESC NULLS LAST, sub_genre DESC NULLS LAST, min_ticket_price DESC NULLS LAST, max_ticket_price DESC NULLS LAST, market DESC NULLS LAST, country DESC NULLS LAST) AS rn
  FROM listings
), current AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), periods AS (
  SELECT city, fetched_at, unnest(forecasts) AS p FROM forecast_records
), clean_periods AS (
  SELECT city, p.isDaytime AS is_daytime, p.temperature AS temperature,
         p.shortForecast AS short_forecast,
         CASE WHEN regexp_matches(regexp_extract(p.startTime, '^[^T ]*'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN TRY_CAST(regexp_extract(p.startTime, '^[^T ]*') AS DATE) END AS start_date,
         fetched_at,
         DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS snapshot_date
  FROM periods
), weather AS (
  SELECT l.id, l.start_date, l.event_type, lower(regexp_replace(l.city, '^\s+|\s+$', '', 'g')) AS place,
         bool_or(coalesce(regexp_matches(d.short_forecast, '(?i)(rain|snow|shower|thunderstorm)'), false)
              OR coalesce(regexp_matches(n.short_forecast, '(?i)(rain|snow|shower|thunderstorm)'), false)) AS wet,
         bool_or(d.short_forecast IS NOT NULL AND n.short_forecast IS NOT NULL) AS forecast
  FROM current l
  LEFT JOIN clean_periods d
    ON d.is_daytime AND d.snapshot_date = l.snapshot_date
   AND d.start_date = l.start_date AND d.city = l.city
  LEFT JOIN clean_periods n
    ON NOT n.is_daytime AND n.snapshot_date = l.snapshot_date
   AND n.start_date = l.start_date AND n.city = l.city
  GROUP BY ALL
), grid AS (
  SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS place, radians(latitude) AS lat, radians(longitude) AS lon
  FROM city_grid QUALIFY row_number() OVER (PARTITION BY place ORDER BY city) = 1
), events AS (
  SELECT * FROM weather LEFT JOIN grid USING (place)
), distances AS (
  SELECT w.id, o.id AS alternative_id,
         2 * 6371 * asin(least(1, sqrt(pow(sin((o.lat - w.lat) / 2), 2) + cos(w.lat) * cos(o.lat) * pow(sin((o.lon - w.lon) / 2), 2)))) AS distance_km
  FROM events w JOIN events o ON o.start_date = w.start_date AND o.event_type = w.event_type
  WHERE w.wet AND NOT o.wet AND o.forecast AND w.lat + w.lon + o.lat + o.lon IS NOT NULL
), nearest AS (
  SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, alternative_id) = 1
)
SELECT id, alternative_id, distance_km FROM events LEFT JOIN nearest USING (id) WHERE wet
