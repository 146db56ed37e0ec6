-- Records landed more than 24 hours after their fetch.
SELECT id, request_id, page, fetched_at, landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay_hours
FROM listing_records
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000
