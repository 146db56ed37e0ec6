-- The newest clean record of every event id.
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
  SELECT * EXCLUDE (rn, snapshot_date) FROM ranked WHERE rn = 1
)
SELECT * FROM current
