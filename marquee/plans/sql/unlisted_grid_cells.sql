-- Fetched cells with no city.
SELECT grid_id, grid_x, grid_y, count(*) AS responses, max(fetched_at) AS last_fetched_at
FROM forecast_responses r
WHERE NOT EXISTS (SELECT 1 FROM city_grid g
                  WHERE g.grid_id = r.grid_id AND g.grid_x = r.grid_x AND g.grid_y = r.grid_y)
GROUP BY grid_id, grid_x, grid_y
