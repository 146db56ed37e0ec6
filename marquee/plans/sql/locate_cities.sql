-- Grid responses paired with the cities of their cell.
SELECT g.city, r.grid_id, r.grid_x, r.grid_y, r.fetched_at, r.status, r.body
FROM forecast_responses r
JOIN city_grid g ON g.grid_id = r.grid_id AND g.grid_x = r.grid_x AND g.grid_y = r.grid_y
