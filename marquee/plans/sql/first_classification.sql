-- Segment, genre and sub-genre of each record's first classification.
SELECT id, fetched_at,
       classifications[1].segment.name AS event_type,
       classifications[1].genre.name AS genre,
       classifications[1].subGenre.name AS sub_genre
FROM listing_records
