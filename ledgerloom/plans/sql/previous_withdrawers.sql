WITH current_payments AS (
    SELECT * FROM (SELECT DISTINCT * FROM wallet_payments)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), @@payment_owners@@
SELECT p.app_id, o.owner_user_id AS user_id, count(*) AS withdrawals, max(p.updated_at) AS last_updated_at
FROM current_payments p JOIN payment_owners o ON o.id = p.id
WHERE p.type = 'withdraw' AND p.status IN (1, 3) AND o.owner_user_id IS NOT NULL AND o.owner_user_id <> 'NA'
GROUP BY p.app_id, o.owner_user_id
