-- Rows and late rows per filed day of the whole log.
SELECT log_date, count(*) AS row_count, count(*) FILTER (WHERE CAST(event_time AS DATE) < log_date) AS late_rows
FROM activity_log GROUP BY log_date
