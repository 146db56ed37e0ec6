-- Local start date read strictly as year-month-day; local time as text.
SELECT id, fetched_at,
       CASE WHEN regexp_matches(dates.start.localDate, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            THEN TRY_CAST(dates.start.localDate AS DATE) END AS start_date,
       dates.start.localTime AS start_time,
       dates.start.dateTimeTBA AS date_tba
FROM listing_records
