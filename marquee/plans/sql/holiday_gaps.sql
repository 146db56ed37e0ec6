-- Dates in each country's lookup range with no usable answer.
WITH looked AS (
  SELECT country, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date,
         json_valid(body) AND json_type(body) = 'ARRAY' AS ok
  FROM holiday_responses
), per_date AS (
  SELECT country, date, bool_or(ok) AS ok FROM looked WHERE date IS NOT NULL GROUP BY country, date
), ranges AS (
  SELECT country, min(date) AS first, max(date) AS last FROM per_date GROUP BY country
), days AS (
  SELECT country, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM ranges
)
SELECT d.country, d.date, CASE WHEN p.date IS NULL THEN 'missing' ELSE 'failed' END AS problem
FROM days d LEFT JOIN per_date p ON p.country = d.country AND p.date = d.date
WHERE p.ok IS NULL OR NOT p.ok
