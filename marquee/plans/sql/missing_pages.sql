-- Per request, pages 0..n-1 never landed; n from the highest landed page.
WITH landed AS (
  SELECT request_id, market, page, fetched_at,
         CAST(json_extract(body, '$.page.totalPages') AS INTEGER) AS total
  FROM listing_pages
  WHERE json_valid(body)
    AND json_type(json_extract(body, '$.page.totalPages')) IN ('UBIGINT', 'BIGINT', 'INTEGER')
), totals AS (
  SELECT request_id, min(market) AS market,
         first(total ORDER BY page DESC, fetched_at DESC) AS n
  FROM landed GROUP BY request_id
), expected AS (
  SELECT request_id, market, CAST(unnest(range(n)) AS INTEGER) AS page
  FROM totals WHERE n > 0
)
SELECT e.request_id, e.market, e.page FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.request_id = e.request_id AND l.page = e.page)
