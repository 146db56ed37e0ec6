-- The local date written at the start of each period's start time.
WITH p AS (
  SELECT city, fetched_at, unnest(forecasts) AS p FROM forecast_records
), d AS (
  SELECT city, fetched_at, p.startTime AS startTime,
         regexp_extract(p.startTime, '^[^T ]*') AS lead FROM p
)
SELECT city, fetched_at, startTime,
       CASE WHEN regexp_matches(lead, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN TRY_CAST(lead AS DATE) END AS start_date
FROM d
