-- Rows and distinct ids per market (the exact count the estimate targets).
SELECT market, count(*) AS records, count(DISTINCT id) AS approx_events
FROM listing_records GROUP BY market
