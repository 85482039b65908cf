-- Number of leaving teachers, children and parents.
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
), kids AS (
  SELECT * FROM children WHERE parent_id IN (
    SELECT id FROM parents WHERE user_id IN (SELECT user_id FROM cohort WHERE type = 'parent'))
), left_child AS (
  SELECT id, child_id, center_id, belong_to_class_id, date_approved, is_approved, date_left FROM (
    SELECT e.*, row_number() OVER (PARTITION BY e.child_id ORDER BY e.id) AS rn FROM enrollments e
    WHERE e.child_id IN (SELECT id FROM kids) AND e.is_approved = false
      AND e.date_left >= (SELECT window_start FROM params)) WHERE rn = 1
), left_parent AS (
  SELECT child_id, date_birth, gender, user_id FROM (
    SELECT k.id AS child_id, k.date_birth, k.gender, p.user_id,
           row_number() OVER (PARTITION BY p.user_id ORDER BY k.id) AS rn
    FROM kids k JOIN parents p ON p.id = k.parent_id WHERE k.id IN (SELECT child_id FROM left_child)) WHERE rn = 1
)
SELECT 'teacher' AS leaver_kind, (SELECT count(*) FROM left_teacher) AS leaver_count
UNION ALL SELECT 'child', (SELECT count(*) FROM left_child)
UNION ALL SELECT 'parent', (SELECT count(*) FROM left_parent)
