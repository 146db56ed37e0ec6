-- Daily quality counts of the raw event feed.
SELECT DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER) AS snapshot_date,
       count(*) AS rows,
       count(*) FILTER (WHERE test) AS test_true,
       count(*) FILTER (WHERE test IS NULL) AS test_null,
       count(*) FILTER (WHERE dates.start.localDate IS NOT NULL AND (CASE WHEN regexp_matches(dates.start.localDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(dates.start.localDate AS DATE) END) IS NULL) AS bad_start_date,
       count(*) FILTER (WHERE dates.start.localDate IS NULL) AS null_start_date,
       count(*) FILTER (WHERE dates.start.localTime IS NULL) AS null_start_time,
       count(*) FILTER (WHERE _embedded.venues[1] IS NULL) AS no_venue,
       count(*) FILTER (WHERE coalesce(len(classifications), 0) = 0) AS no_classification,
       count(*) FILTER (WHERE coalesce(len(priceRanges), 0) = 0) AS no_price,
       count(*) FILTER (WHERE priceRanges[1].min > priceRanges[1].max) AS inverted_price,
       count(*) FILTER (WHERE description IS NULL) AS null_description
FROM listing_records GROUP BY 1
