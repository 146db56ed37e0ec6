-- Every path and type in the landed response bodies, with the bodies that have it.
WITH RECURSIVE responses AS (
  SELECT 'listing_pages' AS source, body, fetched_at FROM listing_pages
  UNION ALL SELECT 'forecast_responses', body, fetched_at FROM forecast_responses
  UNION ALL SELECT 'holiday_responses', body, fetched_at FROM holiday_responses
), numbered AS (
  SELECT *, row_number() OVER () AS n FROM responses
), tree AS (
  SELECT n, '$' AS path, CAST(body AS JSON) AS value FROM numbered WHERE json_valid(body)
  UNION ALL
  SELECT n, child.path, child.value FROM (
    SELECT n, unnest(CASE json_type(value)
      WHEN 'OBJECT' THEN list_transform(json_keys(value), lambda k: {
        'path': path || '.' || k, 'value': json_extract(value, '/' || replace(replace(k, '~', '~0'), '/', '~1'))})
      WHEN 'ARRAY' THEN list_transform(json_extract(value, '$[*]'), lambda e: {'path': path || '[]', 'value': e})
      END) AS child
    FROM tree)
), fields AS (
  SELECT DISTINCT n, path, CASE json_type(value)
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM tree
  UNION ALL SELECT n, '$', 'invalid' FROM numbered WHERE NOT json_valid(body)
)
SELECT source, path, type, count(*) AS bodies, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM fields JOIN numbered USING (n) GROUP BY source, path, type
