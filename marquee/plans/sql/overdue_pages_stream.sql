-- Announced pages without a usable answer within ten minutes.
WITH landed AS (
  SELECT request_id, page, fetched_at, CAST(json_extract(body, '$.page.totalPages') AS INTEGER) AS total
  FROM listing_pages
  WHERE json_valid(body)
    AND json_type(json_extract(body, '$.page.totalPages')) IN ('UBIGINT', 'BIGINT', 'INTEGER')
), announced AS (
  SELECT request_id, CAST(page AS INTEGER) AS page, min(fetched_at) AS announced_at
  FROM (SELECT request_id, unnest(range(total)) AS page, fetched_at FROM landed WHERE total > 0) GROUP BY ALL
)
SELECT a.* FROM announced a
WHERE announced_at + INTERVAL 10 MINUTE < (SELECT max(fetched_at) FROM listing_pages)
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.request_id = a.request_id AND l.page = a.page
                  AND l.fetched_at <= announced_at + INTERVAL 10 MINUTE)
