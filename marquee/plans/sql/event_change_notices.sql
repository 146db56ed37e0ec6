-- Each change of an event's status, start or venue against its last known value.
WITH fetched AS (
  SELECT id, fetched_at,
         max(dates.status.code) AS status,
         CAST(max(CASE WHEN regexp_matches(dates.start.localDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                       THEN TRY_CAST(dates.start.localDate AS DATE) END) AS VARCHAR) AS start_date,
         max(dates.start.localTime) AS start_time,
         max(_embedded.venues[1].name) AS venue_name
  FROM listing_records WHERE test = false GROUP BY ALL
), known AS (
  UNPIVOT fetched ON status, start_date, start_time, venue_name INTO NAME field VALUE new_value
), compared AS (
  SELECT id, field, fetched_at,
         lag(new_value) OVER (PARTITION BY id, field ORDER BY fetched_at) AS old_value,
         new_value
  FROM known
)
SELECT * FROM compared WHERE old_value <> new_value
