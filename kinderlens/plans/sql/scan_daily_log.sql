-- The rows filed under the latest filed day, as stored.
SELECT * FROM activity_log WHERE log_date = (SELECT max(log_date) FROM activity_log)
