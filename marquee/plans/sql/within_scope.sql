-- Records of the default scope: country US, market 6.
SELECT id, request_id, market, country, fetched_at
FROM listing_records WHERE country IN ('US') AND market IN (6)
