-- One row per forecast period with the local date written in its start time.
WITH periods AS (
  SELECT city, fetched_at, unnest(forecasts) AS p FROM forecast_records
), dated AS (
  SELECT city, fetched_at, p, regexp_extract(p.startTime, '^[^T ]*') AS lead FROM periods
)
SELECT city, p.isDaytime AS is_daytime, p.temperature AS temperature,
       p.shortForecast AS short_forecast,
       CASE WHEN regexp_matches(lead, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN TRY_CAST(lead AS DATE) END AS start_date,
       fetched_at
FROM dated
