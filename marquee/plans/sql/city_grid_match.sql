-- Listing and forecast city names matched to grid cities by normal form.
WITH written AS (
  SELECT 'listings' AS source, _embedded.venues[1].city.name AS city FROM listing_records
  UNION ALL SELECT 'forecasts', city FROM forecast_records
  UNION ALL SELECT 'grid', city FROM city_grid
), named AS (
  SELECT source, city, count(*) AS rows, lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS normal_name
  FROM written WHERE city IS NOT NULL GROUP BY source, city
), grid AS (
  SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS normal_name,
         city, grid_id, grid_x, grid_y,
         row_number() OVER (PARTITION BY lower(regexp_replace(city, '^\s+|\s+$', '', 'g'))
                            ORDER BY city) AS rn
  FROM city_grid
)
SELECT n.source, n.city, g.city AS grid_city, g.grid_id, g.grid_x, g.grid_y, n.rows
FROM named n LEFT JOIN grid g ON g.normal_name = n.normal_name AND g.rn = 1
WHERE n.source IN ('listings', 'forecasts')
