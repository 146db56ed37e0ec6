-- The period fields the schedule needs, snake-cased.
WITH p AS (SELECT city, unnest(forecasts) AS p FROM forecast_records)
SELECT city, p.startTime AS startTime, p.isDaytime AS is_daytime,
       p.temperature AS temperature, p.shortForecast AS short_forecast
FROM p
