WITH @@ledger_rows@@,
signed AS (
    SELECT id, user_id, app_id, currency_match, created_at,
           CASE reason_txn_type WHEN 'credit' THEN abs(change) WHEN 'debit' THEN -abs(change) ELSE 0.0 END AS signed_change
    FROM typed_ledger
)
SELECT id, user_id, app_id, currency_match, created_at, signed_change,
       sum(signed_change) OVER (PARTITION BY user_id, app_id, currency_match ORDER BY created_at, id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM signed
