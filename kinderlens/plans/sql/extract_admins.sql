-- Every admin-to-center link as stored.
SELECT id, user_id, center_id FROM center_admins
