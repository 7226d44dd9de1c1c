WITH w AS (SELECT DISTINCT app_id, ident_value, nominated_address FROM wallet_payments WHERE type = 'withdraw' AND nominated_address IS NOT NULL),
shared AS (SELECT app_id, nominated_address FROM w GROUP BY ALL HAVING count(DISTINCT ident_value) > 1)
SELECT w.app_id, w.ident_value, w.nominated_address FROM w JOIN shared USING (app_id, nominated_address)
