-- Each clean listing with the US holiday names of its start date, when that
-- date is 1 to 7 days after the snapshot.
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
), answers AS (
  SELECT country, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, fetched_at,
         json_extract_string(body, '$[*].name') AS names
  FROM holiday_responses
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), calendar AS (
  SELECT date, arg_max(names, fetched_at) AS holidays FROM answers
  WHERE country = 'US' AND date IS NOT NULL GROUP BY date
)
SELECT l.snapshot_date, l.id, l.start_date, l.start_time, c.holidays
FROM listings l
LEFT JOIN calendar c
  ON c.date = l.start_date
 AND l.start_date BETWEEN l.snapshot_date + 1 AND l.snapshot_date + 7
