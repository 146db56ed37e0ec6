-- US calendar for the seven days after the latest lookup's UTC date.
WITH as_of AS (
  SELECT max(DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER)) AS d
  FROM holiday_responses
), days AS (
  SELECT CAST(unnest(generate_series(d + 1, d + 7, INTERVAL 1 DAY)) AS DATE) AS date FROM as_of
), answers AS (
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, fetched_at,
         json_extract_string(body, '$[*].name') AS names
  FROM holiday_responses
  WHERE country = 'US' AND json_valid(body) AND json_type(body) = 'ARRAY'
), latest AS (
  SELECT date, arg_max(names, fetched_at) AS holidays FROM answers GROUP BY date
)
SELECT days.date, latest.holidays FROM days LEFT JOIN latest ON latest.date = days.date
