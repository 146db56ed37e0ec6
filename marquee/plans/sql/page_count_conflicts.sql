-- Requests whose landed pages report different page totals.
WITH landed AS (
  SELECT request_id, market, page, fetched_at,
         CAST(json_extract(body, '$.page.totalPages') AS INTEGER) AS total
  FROM listing_pages
  WHERE json_valid(body)
    AND json_type(json_extract(body, '$.page.totalPages')) IN ('UBIGINT', 'BIGINT', 'INTEGER')
)
SELECT request_id, min(market) AS market, min(total) AS min_total, max(total) AS max_total,
       count(DISTINCT page) AS pages_landed
FROM landed GROUP BY request_id
HAVING min(total) <> max(total)
