-- Accounts with the same phone digits are one person.
WITH numbered AS (
  SELECT id, nullif(ltrim(regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^82', ''), '0'), '') AS number FROM accounts
)
SELECT id AS user_id,
       CASE WHEN number IS NULL THEN id ELSE min(id) OVER (PARTITION BY number) END AS person_id,
       CASE WHEN number IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY number) END AS account_count
FROM numbered
