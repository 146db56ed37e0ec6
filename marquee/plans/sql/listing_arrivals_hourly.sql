-- Records landed per market in each whole UTC hour.
SELECT to_timestamp((epoch_us(landed_at) // 3600000000) * 3600) AS window_start, market,
       count(*) AS records
FROM listing_records GROUP BY 1, 2
