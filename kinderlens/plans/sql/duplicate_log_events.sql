-- Rows occurring more than once, with their number of copies.
SELECT log_date, event_time, center, user_id, menu, action, platform, count(*) AS copies
FROM activity_log GROUP BY ALL HAVING count(*) > 1
