-- user_count as documents: index name, position id, source record.
WITH addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
), uc AS (
  SELECT c.id AS center_id, c.name, c.kind, c.type_name AS type__name, c.status, ch.alpha2 AS address__country__alpha2
  FROM centers c LEFT JOIN chosen ch ON ch.center_id = c.id
), links AS (
  SELECT user_id, center_id, 0 AS role, id AS admin_id, NULL::BIGINT AS employment_id,
         NULL::BIGINT AS child_id, NULL::BIGINT AS enrollment_id
  FROM center_admins WHERE center_id IS NOT NULL
  UNION ALL
  SELECT te.user_id, e.center_id, 1, NULL, e.id, NULL, NULL
  FROM employments e JOIN teachers te ON te.id = e.teacher_id WHERE e.center_id IS NOT NULL
  UNION ALL
  SELECT p.user_id, en.center_id, 2, NULL, NULL, ch.id, en.id
  FROM enrollments en JOIN children ch ON ch.id = en.child_id JOIN parents p ON p.id = ch.parent_id
  WHERE en.center_id IS NOT NULL
), aff AS (
  SELECT user_id, center_id, name, kind, type__name, status, address__country__alpha2 FROM (
    SELECT l.user_id, uc.*, row_number() OVER (
             PARTITION BY l.user_id ORDER BY l.role, l.admin_id ASC NULLS LAST, l.employment_id DESC NULLS LAST,
                                             l.child_id ASC NULLS LAST, l.enrollment_id ASC NULLS LAST) AS rn
    FROM links l JOIN uc ON uc.center_id = l.center_id) WHERE rn = 1
), uc_rows AS (
  SELECT u.type, CASE WHEN aff.address__country__alpha2 = 'KR' THEN aff.kind ELSE 'not_kr' END AS kind
  FROM accounts u JOIN countries co ON co.id = u.country_id LEFT JOIN aff ON aff.user_id = u.id
), ucount AS (
  SELECT type, kind, count(*) AS user_count FROM uc_rows WHERE type IS NOT NULL AND kind IS NOT NULL GROUP BY type, kind
)
SELECT 'user_count-' || (SELECT strftime(max(log_date), '%Y.%m.%d') FROM activity_log) AS _index,
       row_number() OVER (ORDER BY kind = 'not_kr', type, kind) - 1 AS _id,
       struct_pack(type := type, kind := kind, user_count := user_count) AS _source
FROM ucount
