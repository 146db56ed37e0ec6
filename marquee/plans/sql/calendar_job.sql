-- One row per country and valid date looked up, with the latest answer.
WITH looked AS (
  SELECT country, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN fetched_at END AS answered_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_extract_string(body, '$[*].name') END AS names
  FROM holiday_responses
)
SELECT country, date, arg_max(names, answered_at) AS holidays
FROM looked WHERE date IS NOT NULL GROUP BY country, date
