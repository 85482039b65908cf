-- Per center: distinct admins, currently employed teachers, currently enrolled children.
WITH a AS (
  SELECT center_id, count(DISTINCT user_id) AS n FROM center_admins GROUP BY center_id
), t AS (
  SELECT e.center_id, count(DISTINCT te.user_id) AS n
  FROM employments e JOIN teachers te ON te.id = e.teacher_id
  WHERE e.is_approved AND e.date_left IS NULL GROUP BY e.center_id
), k AS (
  SELECT en.center_id, count(DISTINCT en.child_id) AS n
  FROM enrollments en WHERE en.is_approved AND en.date_left IS NULL
    AND en.child_id IN (SELECT id FROM children) GROUP BY en.center_id
)
SELECT c.id AS center_id, coalesce(a.n, 0) AS admin_count, coalesce(t.n, 0) AS teacher_count,
       coalesce(k.n, 0) AS child_count
FROM centers c LEFT JOIN a ON a.center_id = c.id LEFT JOIN t ON t.center_id = c.id LEFT JOIN k ON k.center_id = c.id
