-- Distinct active users per filed day and account type (each day computed as a run on that day).
WITH days AS (
  SELECT DISTINCT log_date AS d, CAST(date_trunc('month', log_date - INTERVAL 1 MONTH) AS TIMESTAMP) AS ws
  FROM activity_log
), counts AS (
  SELECT log_date, center, count(*) AS n FROM activity_log
  WHERE menu IN ('report', 'album', 'notice') AND action = 'create' AND center IS NOT NULL
  GROUP BY log_date, center
), active_centers AS (
  SELECT log_date AS d, center AS center_id FROM counts WHERE center IN (SELECT id FROM centers)
), admin_day AS (
  SELECT DISTINCT a.d, ca.user_id FROM active_centers a JOIN center_admins ca ON ca.center_id = a.center_id
), members AS (
  SELECT user_id FROM teachers WHERE id IN (SELECT teacher_id FROM employments WHERE date_approved IS NOT NULL)
  UNION
  SELECT user_id FROM parents WHERE id IN (
    SELECT parent_id FROM children WHERE id IN (SELECT child_id FROM enrollments WHERE date_approved IS NOT NULL))
), cand AS (
  SELECT d, user_id FROM admin_day
  UNION
  SELECT days.d, members.user_id FROM days CROSS JOIN members
), users AS (
  SELECT u.id AS user_id, u.type, u.last_login FROM accounts u JOIN countries co ON co.id = u.country_id
)
SELECT c.d AS log_date, u.type, count(DISTINCT u.user_id) AS active_user_count
FROM cand c JOIN days ON days.d = c.d JOIN users u ON u.user_id = c.user_id
WHERE u.last_login >= days.ws AND u.type IS NOT NULL
GROUP BY c.d, u.type
