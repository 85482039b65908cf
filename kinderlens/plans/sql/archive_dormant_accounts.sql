-- Rows of each table that go to the archive with accounts unused for six months.
WITH gone AS (
  SELECT id FROM accounts WHERE coalesce(last_login, date_joined) < TIMESTAMP '2025-12-30'
), gone_teachers AS (
  SELECT id FROM teachers WHERE user_id IN (FROM gone)
), gone_children AS (
  SELECT id FROM children WHERE parent_id IN (SELECT id FROM parents WHERE user_id IN (FROM gone))
), marked AS (
  SELECT 'accounts' AS table_name, id IN (FROM gone) AS archived FROM accounts
  UNION ALL SELECT 'center_admins', user_id IN (FROM gone) FROM center_admins
  UNION ALL SELECT 'teachers', user_id IN (FROM gone) FROM teachers
  UNION ALL SELECT 'parents', user_id IN (FROM gone) FROM parents
  UNION ALL SELECT 'push_devices', user_id IN (FROM gone) FROM push_devices
  UNION ALL SELECT 'employments', teacher_id IN (FROM gone_teachers) FROM employments
  UNION ALL SELECT 'children', parent_id IN (SELECT id FROM parents WHERE user_id IN (FROM gone)) FROM children
  UNION ALL SELECT 'enrollments', child_id IN (FROM gone_children) FROM enrollments
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (archived) AS archived_count, count(*) - count(*) FILTER (archived) AS kept_count
FROM marked GROUP BY table_name
