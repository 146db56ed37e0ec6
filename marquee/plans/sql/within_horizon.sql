-- Clean listings starting 1 to 8 days after their snapshot date.
WITH l AS (
  SELECT id, dates.start.localTime AS start_time, _embedded.venues[1].city.name AS city,
         CASE WHEN regexp_matches(dates.start.localDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN TRY_CAST(dates.start.localDate AS DATE) END AS start_date,
         DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS snapshot_date
  FROM listing_records WHERE test = false
)
SELECT snapshot_date, id, start_date, start_time, city FROM l
WHERE start_date BETWEEN snapshot_date + 1 AND snapshot_date + 8
