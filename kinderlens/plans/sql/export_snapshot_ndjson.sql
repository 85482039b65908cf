-- Bulk NDJSON lines of the center_count documents: action line, then source line.
WITH addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
), cc AS (
  SELECT kind, count(*) AS center_count FROM (
    SELECT CASE WHEN ch.alpha2 = 'KR' THEN c.kind ELSE 'not_kr' END AS kind
    FROM centers c LEFT JOIN chosen ch ON ch.center_id = c.id) WHERE kind IS NOT NULL GROUP BY kind
), ccn AS (
  SELECT row_number() OVER (ORDER BY kind = 'not_kr', kind) - 1 AS doc_id, kind, center_count FROM cc
), day AS (
  SELECT strftime(max(log_date), '%Y.%m.%d') AS suffix FROM activity_log
)
SELECT doc_id, CAST(0 AS INTEGER) AS line_no,
       '{"index":{"_index":"center_count-' || (SELECT suffix FROM day) || '","_id":' || CAST(doc_id AS VARCHAR) || '}}' AS line
FROM ccn
UNION ALL
SELECT doc_id, CAST(1 AS INTEGER),
       '{"kind":' || coalesce(to_json(kind)::VARCHAR, 'null') || ',"center_count":' || CAST(center_count AS VARCHAR) || '}'
FROM ccn
