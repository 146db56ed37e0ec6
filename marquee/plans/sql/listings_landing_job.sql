-- The landed record snapshot, read back as page records.
WITH bodies AS (
  SELECT fetch_id, request_id, market, page, json_extract(body, '$._embedded.events') AS events
  FROM listing_pages WHERE json_valid(body)
), positions AS (
  SELECT *, unnest(range(CAST(json_array_length(events) AS BIGINT))) AS position
  FROM bodies WHERE json_type(events) = 'ARRAY'
), page_rows AS (
  SELECT fetch_id, request_id, market, page, CAST(position AS INTEGER) AS position,
         json_extract_string(events, '$[' || position || '].id') AS id,
         json_extract_string(events, '$[' || position || '].name') AS name,
         CAST(json_extract_string(events, '$[' || position || '].test') AS BOOLEAN) AS test,
         json_extract_string(events, '$[' || position || '].dates.start.localDate') AS local_date,
         json_extract_string(events, '$[' || position || '].dates.start.localTime') AS local_time,
         json_extract_string(events, '$[' || position || ']._embedded.venues[0].city.name') AS city
  FROM positions
)
SELECT * FROM page_rows
