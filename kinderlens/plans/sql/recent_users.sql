-- Users with a known country who logged in on or after the window start.
WITH params AS (
  SELECT max(log_date) AS as_of,
         CAST(date_trunc('month', max(log_date) - INTERVAL 1 MONTH) AS TIMESTAMP) AS window_start
  FROM activity_log
)
SELECT u.id AS user_id, u.type, u.last_login FROM accounts u JOIN countries co ON co.id = u.country_id
WHERE u.last_login >= (SELECT window_start FROM params)
