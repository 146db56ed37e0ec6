-- Written city names whose normal form has several spellings.
WITH written AS (
  SELECT 'listings' AS source, _embedded.venues[1].city.name AS city FROM listing_records
  UNION ALL SELECT 'forecasts', city FROM forecast_records
  UNION ALL SELECT 'grid', city FROM city_grid
), named AS (
  SELECT source, city, count(*) AS rows, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS normal_name
  FROM written WHERE city IS NOT NULL GROUP BY source, city
), shared AS (
  SELECT normal_name FROM named GROUP BY normal_name HAVING count(DISTINCT city) >= 2
)
SELECT normal_name, source, city, rows FROM named WHERE normal_name IN (SELECT normal_name FROM shared)
