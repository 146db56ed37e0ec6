-- Latest period per city, date and day flag.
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, start_date, is_daytime
    ORDER BY fetched_at DESC, temperature DESC NULLS LAST, short_forecast DESC NULLS LAST) AS rn
  FROM clean_periods WHERE start_date IS NOT NULL AND is_daytime IS NOT NULL
)
SELECT city, start_date, is_daytime, fetched_at, temperature, short_forecast FROM ranked WHERE rn = 1
