-- Per filed day: all rows, late rows and the largest delay in days.
SELECT log_date, count(*) AS total_rows,
       count(*) FILTER (WHERE CAST(event_time AS DATE) < log_date) AS late_rows,
       CAST(coalesce(max(greatest(date_diff('day', CAST(event_time AS DATE), log_date), 0)), 0) AS INTEGER) AS max_delay_days
FROM activity_log GROUP BY log_date
