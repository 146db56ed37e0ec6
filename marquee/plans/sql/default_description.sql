-- A missing description replaced by the default text.
SELECT id, fetched_at, coalesce(description, 'No description provided.') AS description
FROM listing_records
