-- One row per distinct raw record, projected.
SELECT id, request_id, page, fetched_at, landed_at, name
FROM (SELECT DISTINCT * FROM listing_records)
