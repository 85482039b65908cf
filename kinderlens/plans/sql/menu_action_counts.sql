-- Rows and distinct centers per filed day, menu and action.
SELECT log_date, menu, action, count(*) AS row_count, count(DISTINCT center) AS center_count
FROM activity_log GROUP BY log_date, menu, action
