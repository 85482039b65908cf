-- Per service table: rows read, rows rejected (NULL or repeated id; NULL center_id of an address), rows staged.
WITH t AS (
  SELECT 'countries' AS table_name, id FROM countries
  UNION ALL SELECT 'centers', id FROM centers
  UNION ALL SELECT 'accounts', id FROM accounts
  UNION ALL SELECT 'center_admins', id FROM center_admins
  UNION ALL SELECT 'teachers', id FROM teachers
  UNION ALL SELECT 'parents', id FROM parents
  UNION ALL SELECT 'employments', id FROM employments
  UNION ALL SELECT 'children', id FROM children
  UNION ALL SELECT 'enrollments', id FROM enrollments
  UNION ALL SELECT 'push_devices', id FROM push_devices
), c AS (
  SELECT table_name, id, count(*) OVER (PARTITION BY table_name, id) AS copies FROM t
), r AS (
  SELECT table_name, count(*) AS row_count,
         count(*) FILTER (WHERE id IS NULL OR copies > 1) AS rejected_count FROM c GROUP BY table_name
  UNION ALL
  SELECT 'center_addresses', count(*), count(*) FILTER (WHERE center_id IS NULL) FROM center_addresses
)
SELECT table_name, row_count, rejected_count, row_count - rejected_count AS staged_count FROM r
