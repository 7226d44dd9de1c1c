payment_streams AS (
    SELECT 'deposit' AS stream, id, app_id, status, currency, amount AS native, ex_amount AS usd_value, ident_value, created_at, updated_at
    FROM valued_payments WHERE type = 'deposit' AND status = 3
    UNION ALL
    SELECT 'withdraw', id, app_id, status, currency, amount, ex_amount, ident_value, created_at, updated_at FROM valued_payments WHERE type = 'withdraw'
    UNION ALL
    SELECT 'withdraw_fee', id, app_id, status, currency, withdraw_fee, coalesce(withdraw_fee / rate, withdraw_fee), ident_value, created_at, updated_at
    FROM valued_payments WHERE type = 'withdraw' AND status = 3 AND withdraw_fee > 0
)
