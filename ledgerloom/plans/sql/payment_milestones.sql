WITH @@ledger_rows@@,
r AS (SELECT * FROM ledger_rows WHERE reason IN ('deposit', 'withdraw')),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, reason ORDER BY created_at, id) AS rf,
              row_number() OVER (PARTITION BY user_id, reason ORDER BY created_at DESC, id DESC) AS rl
    FROM r
),
pairs AS (SELECT DISTINCT user_id, app_id FROM r)
SELECT p.user_id, p.app_id,
   (SELECT created_at FROM ranked k WHERE k.user_id = p.user_id AND k.reason = 'deposit' AND k.rf = 1 AND k.app_id IS NOT DISTINCT FROM p.app_id) AS first_deposit_at,
   (SELECT created_at FROM ranked k WHERE k.user_id = p.user_id AND k.reason = 'deposit' AND k.rl = 1 AND k.app_id IS NOT DISTINCT FROM p.app_id) AS last_deposit_at,
   (SELECT created_at FROM ranked k WHERE k.user_id = p.user_id AND k.reason = 'withdraw' AND k.rf = 1 AND k.app_id IS NOT DISTINCT FROM p.app_id) AS first_withdraw_at,
   (SELECT created_at FROM ranked k WHERE k.user_id = p.user_id AND k.reason = 'withdraw' AND k.rl = 1 AND k.app_id IS NOT DISTINCT FROM p.app_id) AS last_withdraw_at
FROM pairs p
