-- Ids listed more than once in a snapshot, with the number of exact copies.
WITH copies AS (
  SELECT *, count(*) AS n FROM listing_records GROUP BY ALL
)
SELECT DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS snapshot_date, id, sum(n) AS records, count(*) AS distinct_records,
       sum(n) - count(*) AS exact_copies
FROM copies GROUP BY 1, 2 HAVING sum(n) > 1
