-- Every device labelled ios (push type apns) or android (anything else, NULL included).
SELECT id, push_type, CASE WHEN push_type = 'apns' THEN 'ios' ELSE 'android' END AS platform FROM push_devices
