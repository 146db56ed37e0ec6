-- Fetches with several night periods for one city and date.
WITH periods AS (
  SELECT city, fetched_at, unnest(forecasts) AS p FROM forecast_records
), clean_periods AS (
  SELECT city, p.isDaytime AS is_daytime, p.temperature AS temperature,
         p.shortForecast AS short_forecast,
         CASE WHEN regexp_matches(regexp_extract(p.startTime, '^[^T ]*'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN TRY_CAST(regexp_extract(p.startTime, '^[^T ]*') AS DATE) END AS start_date,
         fetched_at,
         DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS snapshot_date
  FROM periods
)
SELECT city, fetched_at, start_date, count(*) AS night_periods
FROM clean_periods WHERE NOT is_daytime AND start_date IS NOT NULL
GROUP BY city, fetched_at, start_date HAVING count(*) > 1
