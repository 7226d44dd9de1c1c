WITH @@valued_payments@@,
depositors AS (SELECT DISTINCT ident_value FROM valued_payments WHERE type = 'deposit' AND status = 3)
SELECT ident_value, app_id,
       coalesce(sum(ex_amount) FILTER (WHERE type = 'deposit' AND status = 3), 0.0) AS deposits_usd,
       coalesce(sum(ex_amount) FILTER (WHERE type = 'withdraw' AND status = 3), 0.0) AS withdrawals_usd,
       coalesce(sum(ex_amount) FILTER (WHERE type = 'deposit' AND status = 3), 0.0)
         / nullif(coalesce(sum(ex_amount) FILTER (WHERE type = 'withdraw' AND status = 3), 0.0), 0.0) AS ratio
FROM valued_payments WHERE ident_value IN (SELECT ident_value FROM depositors)
GROUP BY ident_value, app_id
