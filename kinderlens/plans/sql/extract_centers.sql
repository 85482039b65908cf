-- Each center with type, portal code, address country and admins (outer joins).
SELECT c.id AS center_id, c.created, c.name, c.kind, c.type_name AS type__name, c.phone,
       c.portal_code AS portal_center__code, co.alpha2 AS address__country__alpha2,
       a.state AS address__state, a.city AS address__city, ad.user_id AS admin__user_id, c.status
FROM centers c
LEFT JOIN center_addresses a ON a.center_id = c.id
LEFT JOIN countries co ON co.id = a.country_id
LEFT JOIN center_admins ad ON ad.center_id = c.id
