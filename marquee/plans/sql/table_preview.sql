-- First five raw records by id, fetch time, request and page.
SELECT id, fetched_at, request_id, page, name FROM listing_records
ORDER BY id NULLS FIRST, fetched_at NULLS FIRST, request_id NULLS FIRST, page NULLS FIRST
LIMIT 5
