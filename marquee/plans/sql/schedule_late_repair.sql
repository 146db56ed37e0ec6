-- One run per landing date: the snapshot dates it touched, and their schedule rows so far.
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
), arrivals AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(landed_at) // 86400000000 AS INTEGER) AS run_date,
         DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS snapshot_date, count(*) AS landed
  FROM listing_records GROUP BY ALL
), built AS (
  SELECT l.snapshot_date, DATE '1970-01-01' + CAST(epoch_us(l.landed_at) // 86400000000 AS INTEGER) AS landed_on, count(*) AS n
  FROM listings l
  LEFT JOIN clean_periods d ON d.is_daytime AND d.snapshot_date = l.snapshot_date AND d.start_date = l.start_date AND d.city = l.city
  LEFT JOIN clean_periods n ON NOT n.is_daytime AND n.snapshot_date = l.snapshot_date AND n.start_date = l.start_date AND n.city = l.city
  GROUP BY ALL
)
SELECT run_date, a.snapshot_date, landed, CAST(coalesce(sum(n), 0) AS BIGINT) AS schedule_rows
FROM arrivals a LEFT JOIN built b ON b.snapshot_date = a.snapshot_date AND landed_on <= run_date
GROUP BY ALL
