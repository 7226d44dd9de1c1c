WITH @@valued_payments@@, @@payment_streams@@, @@payment_owners@@,
owned AS (
    SELECT o.owner_user_id AS user_id, s.id, s.created_at, s.status, s.usd_value
    FROM payment_streams s JOIN payment_owners o ON o.id = s.id
    WHERE s.stream = 'withdraw' AND o.owner_user_id IS NOT NULL AND o.owner_user_id <> 'NA'
)
SELECT user_id, id, created_at, status, usd_value FROM owned
QUALIFY created_at = max(created_at) OVER (PARTITION BY user_id)
