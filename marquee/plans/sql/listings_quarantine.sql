-- Raw records failing a check, with the failed checks in order.
WITH checked AS (
  SELECT id, request_id, page, fetched_at,
         list_filter([
           CASE WHEN test IS NULL THEN 'unknown_test_flag' END,
           CASE WHEN dates.start.localDate IS NOT NULL AND (CASE WHEN regexp_matches(dates.start.localDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(dates.start.localDate AS DATE) END) IS NULL THEN 'bad_start_date' END,
           CASE WHEN _embedded.venues[1] IS NULL THEN 'no_venue' END,
           CASE WHEN priceRanges[1].min > priceRanges[1].max THEN 'price_order' END
         ], lambda r: r IS NOT NULL) AS reasons
  FROM listing_records
)
SELECT * FROM checked WHERE len(reasons) > 0
