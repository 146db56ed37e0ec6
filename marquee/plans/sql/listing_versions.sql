-- Each listing's content whenever it differs from the fetch before.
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
    market, country, request_id, page, fetched_at, landed_at
  FROM listing_records
  WHERE test = false
), fetched AS (
  SELECT * FROM listings QUALIFY row_number() OVER (
    PARTITION BY id, fetched_at ORDER BY landed_at DESC, request_id DESC, page DESC,
      description DESC NULLS LAST, info DESC NULLS LAST, name DESC NULLS LAST, please_note DESC NULLS LAST, url DESC NULLS LAST,
      venue_name DESC NULLS LAST, city DESC NULLS LAST, zip_code DESC NULLS LAST, start_date DESC NULLS LAST,
      start_time DESC NULLS LAST, event_type DESC NULLS LAST, genre DESC NULLS LAST, sub_genre DESC NULLS LAST,
      min_ticket_price DESC NULLS LAST, max_ticket_price DESC NULLS LAST, market DESC NULLS LAST, country DESC NULLS LAST) = 1
), compared AS (
  SELECT *, row(description, info, name, please_note, url, venue_name, city, zip_code, start_date, start_time,
                event_type, genre, sub_genre, min_ticket_price, max_ticket_price, market, country) AS content
  FROM fetched
), opened AS (
  SELECT * FROM compared WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
)
SELECT id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to,
       description, info, name, please_note, url, venue_name, city, zip_code, start_date, start_time,
       event_type, genre, sub_genre, min_ticket_price, max_ticket_price, market, country
FROM opened
