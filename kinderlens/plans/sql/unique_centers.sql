-- One row per center with the country of its first address by (alpha2, state, city), NULLs last.
WITH addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 AS address__country__alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
)
SELECT c.id AS center_id, c.created, c.name, c.kind, c.type_name AS type__name, c.status, ch.address__country__alpha2
FROM centers c LEFT JOIN chosen ch ON ch.center_id = c.id
