-- New domestic teachers of the window (own country KR, joined on or after the window start).
WITH params AS (
  SELECT max(log_date) AS as_of,
         CAST(date_trunc('month', max(log_date) - INTERVAL 1 MONTH) AS TIMESTAMP) AS window_start
  FROM activity_log
), cohort AS (
  SELECT u.id AS user_id, u.username, u.type, u.phone, u.date_joined, u.last_login, u.subscription_updated_at,
         co.alpha2, u.subscription, u.third_party_consent
  FROM accounts u JOIN countries co ON co.id = u.country_id
  WHERE co.alpha2 = 'KR' AND u.date_joined >= (SELECT window_start FROM params)
)
SELECT * FROM cohort WHERE type = 'teacher'
