-- Content-creating events per filed day and center.
SELECT log_date, center, count(*) AS event_count FROM activity_log
WHERE menu IN ('report', 'album', 'notice') AND action = 'create' AND center IS NOT NULL
GROUP BY log_date, center
