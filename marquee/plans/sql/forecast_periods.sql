-- One row per period in each landed forecast-grid response body.
WITH bodies AS (
  SELECT grid_id, grid_x, grid_y, fetched_at, json_extract(body, '$.properties.periods') AS periods
  FROM forecast_responses WHERE json_valid(body)
), positions AS (
  SELECT *, unnest(range(CAST(json_array_length(periods) AS BIGINT))) AS i
  FROM bodies WHERE json_type(periods) = 'ARRAY'
), rows AS (
  SELECT grid_id, grid_x, grid_y, fetched_at,
         CAST(json_extract(periods, '$[' || i || '].number') AS INTEGER) AS number,
         json_extract_string(periods, '$[' || i || '].startTime') AS start_time,
         CAST(json_extract_string(periods, '$[' || i || '].isDaytime') AS BOOLEAN) AS is_daytime,
         CAST(json_extract(periods, '$[' || i || '].temperature') AS BIGINT) AS temperature,
         json_extract_string(periods, '$[' || i || '].shortForecast') AS short_forecast
  FROM positions
)
SELECT *, CASE WHEN regexp_matches(regexp_extract(start_time, '^[^T ]*'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
               THEN TRY_CAST(regexp_extract(start_time, '^[^T ]*') AS DATE) END AS start_date
FROM rows
