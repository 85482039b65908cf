-- Detail columns of the centers logged on the run day (latest filed day).
SELECT c.id AS center_id, c.created, c.modified, c.name, c.kind, c.type_id, c.num_registration, c.unique_key,
       c.portal_center_id, c.phone, c.language, c.homepage_domain, c.main_admin_user_id, c.hash, c.status, c.app_type
FROM centers c
WHERE c.id IN (SELECT center FROM activity_log
               WHERE log_date = (SELECT max(log_date) FROM activity_log) AND center IS NOT NULL)
