-- The five published documents of the run day (latest filed day), one row per document field.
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
), params AS (
  SELECT max(log_date) AS as_of, strftime(max(log_date), '%Y.%m.%d') AS suffix,
         CAST(date_trunc('month', max(log_date) - INTERVAL 1 MONTH) AS TIMESTAMP) AS window_start
  FROM activity_log
), uc_rows AS (
  SELECT u.type, CASE WHEN aff.address__country__alpha2 = 'KR' THEN aff.kind ELSE 'not_kr' END AS kind
  FROM accounts u JOIN countries co ON co.id = u.country_id LEFT JOIN aff ON aff.user_id = u.id
), ucount AS (
  SELECT type, kind, count(*) AS user_count FROM uc_rows WHERE type IS NOT NULL AND kind IS NOT NULL GROUP BY type, kind
), ucn AS (
  SELECT row_number() OVER (ORDER BY kind = 'not_kr', type, kind) - 1 AS doc_id, * FROM ucount
), cc AS (
  SELECT kind, count(*) AS center_count FROM (
    SELECT CASE WHEN ch.alpha2 = 'KR' THEN c.kind ELSE 'not_kr' END AS kind
    FROM centers c LEFT JOIN chosen ch ON ch.center_id = c.id) WHERE kind IS NOT NULL GROUP BY kind
), ccn AS (
  SELECT row_number() OVER (ORDER BY kind = 'not_kr', kind) - 1 AS doc_id, kind, center_count FROM cc
), ids AS (
  SELECT center AS center_id, count(*) AS event_count FROM activity_log
  WHERE log_date = (SELECT as_of FROM params) AND menu IN ('report', 'album', 'notice') AND action = 'create'
    AND center IS NOT NULL
  GROUP BY center ORDER BY event_count DESC, center_id ASC LIMIT 50000
), details AS (
  SELECT c.*, ch.alpha2 AS address__country__alpha2 FROM centers c
  JOIN ids ON ids.center_id = c.id LEFT JOIN chosen ch ON ch.center_id = c.id
), ac AS (
  SELECT kind, sum(n)::BIGINT AS n FROM (
    SELECT CASE WHEN address__country__alpha2 = 'KR' THEN kind ELSE 'not_kr' END AS kind, 1 AS n FROM details
    UNION ALL SELECT 'not_kr', 0) WHERE kind IS NOT NULL GROUP BY kind
), recent AS (
  SELECT u.id AS user_id, u.type FROM accounts u JOIN countries co ON co.id = u.country_id
  WHERE u.last_login >= (SELECT window_start FROM params)
), active AS (
  SELECT user_id, type FROM recent WHERE user_id IN (
    SELECT user_id FROM center_admins WHERE center_id IN (SELECT id FROM details)
    UNION ALL SELECT user_id FROM teachers
      WHERE id IN (SELECT teacher_id FROM employments WHERE date_approved IS NOT NULL)
    UNION ALL SELECT user_id FROM parents WHERE id IN (
      SELECT parent_id FROM children WHERE id IN (SELECT child_id FROM enrollments WHERE date_approved IS NOT NULL)))
), au AS (
  SELECT type, count(*) AS n FROM active WHERE type IS NOT NULL GROUP BY type
), dv AS (
  SELECT row_number() OVER (ORDER BY push_type, os_version) - 1 AS doc_id,
         CASE WHEN push_type = 'apns' THEN 'ios' ELSE 'android' END AS os, os_version AS version, n AS count
  FROM (SELECT push_type, os AS os_version, count(*) AS n FROM push_devices
        WHERE push_type IS NOT NULL AND os IS NOT NULL GROUP BY push_type, os)
), docs AS (
  SELECT 'user_count' AS report, doc_id, 'type' AS field, type AS value FROM ucn
  UNION ALL SELECT 'user_count', doc_id, 'kind', kind FROM ucn
  UNION ALL SELECT 'user_count', doc_id, 'user_count', CAST(user_count AS VARCHAR) FROM ucn
  UNION ALL SELECT 'center_count', doc_id, 'kind', kind FROM ccn
  UNION ALL SELECT 'center_count', doc_id, 'center_count', CAST(center_count AS VARCHAR) FROM ccn
  UNION ALL SELECT 'active_center', 0, kind, CAST(n AS VARCHAR) FROM ac
  UNION ALL SELECT 'active_user', 0, type, CAST(n AS VARCHAR) FROM au
  UNION ALL SELECT 'device_ver', doc_id, 'os', os FROM dv
  UNION ALL SELECT 'device_ver', doc_id, 'version', version FROM dv
  UNION ALL SELECT 'device_ver', doc_id, 'count', CAST(count AS VARCHAR) FROM dv
)
SELECT report || '-' || (SELECT suffix FROM params) AS index_name, CAST(doc_id AS BIGINT) AS doc_id, field, value FROM docs
