WITH @@valued_payments@@, @@payment_streams@@, @@payment_owners@@,
owned AS (
    SELECT o.owner_user_id AS user_id, s.id, s.created_at, s.usd_value
    FROM payment_streams s JOIN payment_owners o ON o.id = s.id
    WHERE s.stream = 'deposit' AND o.owner_user_id IS NOT NULL AND o.owner_user_id <> 'NA'
)
SELECT * FROM (SELECT user_id, id, created_at, usd_value, CAST(rank() OVER (PARTITION BY user_id ORDER BY created_at) AS INTEGER) AS txn_rank FROM owned)
WHERE txn_rank <= 5
