-- Daytime forecast changes per city and date across fetches.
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
), day AS (
  SELECT * FROM clean_periods WHERE is_daytime AND start_date IS NOT NULL AND temperature IS NOT NULL
)
SELECT city, start_date, count(DISTINCT fetched_at) AS fetches,
       first(temperature ORDER BY fetched_at, temperature DESC) AS first_temperature,
       first(temperature ORDER BY fetched_at DESC, temperature DESC) AS last_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       max(temperature) - min(temperature) AS spread
FROM day GROUP BY city, start_date
