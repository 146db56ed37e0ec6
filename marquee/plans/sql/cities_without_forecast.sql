-- Listing cities with no forecast period in their snapshot.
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
)
SELECT l.snapshot_date, l.city, count(*) AS listings
FROM listings l
WHERE l.city IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM clean_periods p WHERE p.snapshot_date = l.snapshot_date AND p.city = l.city)
GROUP BY 1, 2
