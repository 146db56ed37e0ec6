-- Minimum, maximum and type of each record's first price range.
SELECT id, fetched_at,
       priceRanges[1].min AS min_ticket_price,
       priceRanges[1].max AS max_ticket_price,
       priceRanges[1].type AS price_type
FROM listing_records
