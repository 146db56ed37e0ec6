-- US holiday lookups reduced to date and names (NULL for failed bodies).
SELECT country, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date,
       fetched_at, status,
       CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
            THEN json_extract_string(body, '$[*].name') END AS holidays
FROM holiday_responses WHERE country = 'US'
