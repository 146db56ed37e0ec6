-- Fetches without periods and periods failing a check.
WITH periods AS (
  SELECT city, fetched_at, unnest(forecasts) AS p FROM forecast_records
), checked AS (
  SELECT city, fetched_at, p.number AS number,
         list_filter([
           CASE WHEN NOT coalesce(regexp_matches(regexp_extract(p.startTime, '^[^T ]*'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                      AND TRY_CAST(regexp_extract(p.startTime, '^[^T ]*') AS DATE) IS NOT NULL, false)
                THEN 'bad_start_time' END,
           CASE WHEN p.isDaytime IS NULL THEN 'no_day_flag' END,
           CASE WHEN p.temperature IS NULL THEN 'no_temperature' END
         ], lambda r: r IS NOT NULL) AS reasons
  FROM periods
)
SELECT * FROM checked WHERE len(reasons) > 0
UNION ALL
SELECT city, fetched_at, CAST(NULL AS INTEGER) AS number, ['no_periods'] AS reasons
FROM forecast_records WHERE coalesce(len(forecasts), 0) = 0
