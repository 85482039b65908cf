-- New teachers with a left unapproved employment: the highest such id per user.
WITH params AS (
  SELECT max(log_date) AS as_of,
         CAST(date_trunc('month', max(log_date) - INTERVAL 1 MONTH) AS TIMESTAMP) AS window_start
  FROM activity_log
), cohort AS (
  SELECT u.id AS user_id, u.username, u.type, u.phone, u.date_joined, u.last_login, u.subscription_updated_at,
         co.alpha2, u.subscription, u.third_party_consent
  FROM accounts u JOIN countries co ON co.id = u.country_id
  WHERE co.alpha2 = 'KR' AND u.date_joined >= (SELECT window_start FROM params)
), left_teacher AS (
  SELECT id, teacher_id, center_id, class_in_charge_id, user_id, date_approved, is_approved, date_left FROM (
    SELECT e.*, t.user_id, row_number() OVER (PARTITION BY t.user_id ORDER BY e.id DESC) AS rn
    FROM employments e JOIN teachers t ON t.id = e.teacher_id
    WHERE t.user_id IN (SELECT user_id FROM cohort WHERE type = 'teacher') AND e.is_approved = false
      AND e.date_left >= (SELECT window_start FROM params)) WHERE rn = 1
)
SELECT * FROM left_teacher
