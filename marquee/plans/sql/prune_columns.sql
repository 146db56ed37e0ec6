-- Records without the feed's unused top-level fields.
SELECT id, request_id, market, country, page, fetched_at, landed_at, name, url,
       description, info, pleaseNote, dates, _embedded, classifications, priceRanges
FROM listing_records
