-- Every push device as stored.
SELECT id, user_id, app_version, os, push_type, last_login, last_logout FROM push_devices
