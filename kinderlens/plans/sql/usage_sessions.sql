-- Visits of each user: actions at most 30 minutes apart.
WITH actions AS (
  SELECT user_id, event_time FROM (SELECT DISTINCT * FROM activity_log) WHERE user_id IS NOT NULL
), marked AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, FALSE) AS gap
  FROM actions WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), visits AS (
  SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM marked
)
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS action_count
FROM visits GROUP BY user_id, visit
