-- All devices per push type and OS version, labelled ios/android after grouping.
SELECT CASE WHEN g.push_type = 'apns' THEN 'ios' ELSE 'android' END AS os, g.os_version AS version, g.n AS count
FROM (SELECT d.push_type, d.os AS os_version, count(*) AS n FROM push_devices d
      WHERE d.push_type IS NOT NULL AND d.os IS NOT NULL GROUP BY d.push_type, d.os) g
