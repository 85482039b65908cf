-- Users with their own country code; unknown countries dropped.
SELECT u.id AS user_id, u.username, u.type, u.phone, u.date_joined, u.last_login,
       u.subscription_updated_at, co.alpha2, u.subscription, u.third_party_consent
FROM accounts u JOIN countries co ON co.id = u.country_id
