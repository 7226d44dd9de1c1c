WITH @@ledger_rows@@,
bal AS (
    SELECT user_id, app_id, currency, sum(change) AS balance FROM ledger_rows
    WHERE currency LIKE 'B%' AND substr(currency, 2) IN ('USD', 'ETH', 'XTZ', 'BOLT')
    GROUP BY user_id, app_id, currency HAVING sum(change) > 0
),
latest AS (
    SELECT user_id, last_login FROM players
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
),
idle AS (
    SELECT DISTINCT user_id, last_login FROM latest
    WHERE last_login IS NOT NULL AND last_login < TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 169 HOUR
),
payers AS (
    SELECT DISTINCT i.user_id FROM player_idents i WHERE i.ident_value IN (SELECT ident_value FROM wallet_payments)
)
SELECT b.user_id, b.app_id, b.currency, b.balance, i.last_login
FROM bal b JOIN idle i USING (user_id)
WHERE b.user_id NOT IN (SELECT user_id FROM payers)
