-- Per filed day: window start and the dated names of a run on that day.
SELECT log_date, CAST(date_trunc('month', log_date - INTERVAL 1 MONTH) AS DATE) AS window_start,
       'logstash-' || strftime(log_date, '%Y.%m.%d') AS log_index, strftime(log_date, '%Y.%m.%d') AS suffix
FROM (SELECT DISTINCT log_date FROM activity_log)
