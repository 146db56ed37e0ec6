-- The note field under its snake-case name.
SELECT id, fetched_at, pleaseNote AS please_note FROM listing_records
