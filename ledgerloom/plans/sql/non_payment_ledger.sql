WITH @@rate_grid@@,
@@ledger_rows@@
SELECT l.id, l.user_id, l.app_id, l.currency, l.currency_match, l.reason, l.reason_category, l.reason_txn_type, l.change,
       CASE WHEN g.rate_close IS NULL THEN round(l.change, 2) ELSE round(l.change / g.rate_close, 2) END AS ex_value,
       l.created_at, CAST(NULL AS BIGINT) AS payment_id, CAST(NULL AS VARCHAR) AS payment_status, CAST(NULL AS DOUBLE) AS payment_ex_amount
FROM typed_ledger l
LEFT JOIN rate_grid g ON g.target = l.currency_match AND g.ts_start = time_bucket(INTERVAL 10 MINUTE, l.created_at)
WHERE l.reason_category IS NOT NULL AND l.reason_category NOT IN ('deposit', 'withdraw')
