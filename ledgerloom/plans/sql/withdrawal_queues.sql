WITH @@valued_payments@@
SELECT CASE WHEN status = 0 THEN 'pending' ELSE 'approved_today' END AS queue, id, app_id, ident_value, amount, ex_amount, created_at
FROM valued_payments
WHERE type = 'withdraw' AND (status = 0 OR (status IN (1, 3) AND CAST(decided_at AS DATE) = DATE '2024-01-31'))
