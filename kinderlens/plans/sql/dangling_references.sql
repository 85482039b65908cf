-- NULL and unmatched values of every foreign reference between the service tables.
WITH refs AS (
  SELECT 'center_addresses.country_id' AS reference, country_id AS v, country_id IN (SELECT id FROM countries) AS ok FROM center_addresses
  UNION ALL SELECT 'accounts.country_id', country_id, country_id IN (SELECT id FROM countries) FROM accounts
  UNION ALL SELECT 'center_addresses.center_id', center_id, center_id IN (SELECT id FROM centers) FROM center_addresses
  UNION ALL SELECT 'center_admins.center_id', center_id, center_id IN (SELECT id FROM centers) FROM center_admins
  UNION ALL SELECT 'employments.center_id', center_id, center_id IN (SELECT id FROM centers) FROM employments
  UNION ALL SELECT 'enrollments.center_id', center_id, center_id IN (SELECT id FROM centers) FROM enrollments
  UNION ALL SELECT 'activity_log.center', center, center IN (SELECT id FROM centers) FROM activity_log
  UNION ALL SELECT 'center_admins.user_id', user_id, user_id IN (SELECT id FROM accounts) FROM center_admins
  UNION ALL SELECT 'teachers.user_id', user_id, user_id IN (SELECT id FROM accounts) FROM teachers
  UNION ALL SELECT 'parents.user_id', user_id, user_id IN (SELECT id FROM accounts) FROM parents
  UNION ALL SELECT 'push_devices.user_id', user_id, user_id IN (SELECT id FROM accounts) FROM push_devices
  UNION ALL SELECT 'employments.teacher_id', teacher_id, teacher_id IN (SELECT id FROM teachers) FROM employments
  UNION ALL SELECT 'children.parent_id', parent_id, parent_id IN (SELECT id FROM parents) FROM children
  UNION ALL SELECT 'enrollments.child_id', child_id, child_id IN (SELECT id FROM children) FROM enrollments
)
SELECT reference, count(*) FILTER (WHERE v IS NULL) AS null_rows,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS dangling_rows
FROM refs GROUP BY reference
