-- Mean absolute gap between early daytime forecasts and the final one.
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
), finals AS (
  SELECT city, start_date, max(fetched_at) AS last_fetch,
         first(temperature ORDER BY fetched_at DESC, temperature DESC) AS final
  FROM day GROUP BY city, start_date
)
SELECT d.city, CAST(d.start_date - d.snapshot_date AS INTEGER) AS lead, count(*) AS periods,
       avg(abs(d.temperature - f.final)) AS mean_abs_diff
FROM day d JOIN finals f ON f.city = d.city AND f.start_date = d.start_date
WHERE d.fetched_at < f.last_fetch AND d.start_date - d.snapshot_date BETWEEN 1 AND 7
GROUP BY 1, 2
