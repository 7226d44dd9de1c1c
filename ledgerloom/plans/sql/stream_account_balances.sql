WITH @@ledger_rows@@,
signed AS (
    SELECT id, user_id, app_id, currency_match, created_at,
           CASE reason_txn_type WHEN 'credit' THEN abs(change) WHEN 'debit' THEN -abs(change) ELSE 0.0 END AS signed_change
    FROM typed_ledger
),
bal AS (
    SELECT *, sum(signed_change) OVER (PARTITION BY user_id, app_id, currency_match ORDER BY created_at, id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM signed
),
rows_all AS (
    SELECT id, 1 AS is_real, user_id, app_id, currency_match, created_at, signed_change, balance FROM bal
    UNION ALL
    SELECT id, 0, user_id, app_id, currency_match, created_at, -greatest(balance, signed_change), NULL FROM bal WHERE balance < 0
),
repaired AS (
    SELECT *, sum(signed_change) OVER (PARTITION BY user_id, app_id, currency_match ORDER BY created_at, id, is_real
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repaired_balance
    FROM rows_all
)
SELECT user_id, app_id, currency_match, id AS last_id, created_at AS last_created_at, balance, repaired_balance
FROM repaired WHERE is_real = 1
QUALIFY row_number() OVER (PARTITION BY user_id, app_id, currency_match ORDER BY created_at DESC, id DESC) = 1
