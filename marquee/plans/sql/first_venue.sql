-- Name, city and postal code of each record's first venue.
SELECT id, fetched_at,
       _embedded.venues[1].name AS venue_name,
       _embedded.venues[1].city.name AS city,
       _embedded.venues[1].postalCode AS zip_code
FROM listing_records
