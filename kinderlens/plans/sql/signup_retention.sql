-- New users per sign-up day and type, and how many the activity log shows on each day since.
WITH span AS (SELECT min(log_date) AS lo, max(log_date) AS hi FROM activity_log),
fresh AS (
  SELECT a.id, a.type, CAST(date_joined AS DATE) AS joined_date FROM accounts a, span
  WHERE country_id IN (SELECT id FROM countries) AND type IS NOT NULL AND CAST(date_joined AS DATE) BETWEEN lo AND hi
), cohorts AS (SELECT joined_date, type, count(*) AS cohort_size FROM fresh GROUP BY ALL),
days AS (SELECT c.*, CAST(unnest(range(0, date_diff('day', joined_date, hi) + 1)) AS INTEGER) AS day_number FROM cohorts c, span),
seen AS (
  SELECT joined_date, type, date_diff('day', joined_date, log_date) AS day_number, count(DISTINCT id) AS n
  FROM fresh JOIN activity_log ON user_id = id GROUP BY ALL
)
SELECT d.joined_date, d.type, d.day_number, cohort_size, coalesce(n, 0) AS seen_count
FROM days d LEFT JOIN seen USING (joined_date, type, day_number)
