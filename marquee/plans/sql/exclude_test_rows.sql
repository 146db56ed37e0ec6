-- Records explicitly flagged as not being test records.
SELECT id, request_id, page, fetched_at, name FROM listing_records WHERE test = false
