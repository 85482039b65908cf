-- Children of new parents with a left unapproved enrollment: the lowest such id per child.
WITH params AS (
  SELECT max(log_date) AS as_of,
         CAST(date_trunc('month', max(log_date) - INTERVAL 1 MONTH) AS TIMESTAMP) AS window_start
  FROM activity_log
), cohort AS (
  SELECT u.id AS user_id, u.username, u.type, u.phone, u.date_joined, u.last_login, u.subscription_updated_at,
         co.alpha2, u.subscription, u.third_party_consent
  FROM accounts u JOIN countries co ON co.id = u.country_id
  WHERE co.alpha2 = 'KR' AND u.date_joined >= (SELECT window_start FROM params)
), kids AS (
  SELECT * FROM children WHERE parent_id IN (
    SELECT id FROM parents WHERE user_id IN (SELECT user_id FROM cohort WHERE type = 'parent'))
), left_child AS (
  SELECT id, child_id, center_id, belong_to_class_id, date_approved, is_approved, date_left FROM (
    SELECT e.*, row_number() OVER (PARTITION BY e.child_id ORDER BY e.id) AS rn FROM enrollments e
    WHERE e.child_id IN (SELECT id FROM kids) AND e.is_approved = false
      AND e.date_left >= (SELECT window_start FROM params)) WHERE rn = 1
)
SELECT * FROM left_child
