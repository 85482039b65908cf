-- Rows and rows without center per filed day.
SELECT log_date, count(*) AS row_count, count(*) FILTER (WHERE center IS NULL) AS center_null_count
FROM activity_log GROUP BY log_date
