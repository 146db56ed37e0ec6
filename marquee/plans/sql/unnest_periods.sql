-- One row per forecast period with its fields as columns.
WITH p AS (SELECT city, fetched_at, unnest(forecasts) AS p FROM forecast_records)
SELECT city, fetched_at, p.number AS number, p.name AS name, p.startTime AS startTime,
       p.endTime AS endTime, p.isDaytime AS isDaytime, p.temperature AS temperature,
       p.temperatureUnit AS temperatureUnit, p.windSpeed AS windSpeed,
       p.windDirection AS windDirection, p.shortForecast AS shortForecast,
       p.detailedForecast AS detailedForecast
FROM p
