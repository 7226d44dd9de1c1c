WITH @@rate_grid@@,
@@ledger_rows@@,
npl AS (
    SELECT l.user_id, l.app_id, l.currency, l.currency_match, l.reason, l.reason_category, l.reason_txn_type, l.change,
           CASE WHEN g.rate_close IS NULL THEN round(l.change, 2) ELSE round(l.change / g.rate_close, 2) END AS ex_value,
           l.created_at
    FROM typed_ledger l
    LEFT JOIN rate_grid g ON g.target = l.currency_match AND g.ts_start = time_bucket(INTERVAL 10 MINUTE, l.created_at)
    WHERE l.reason_category IS NOT NULL AND l.reason_category NOT IN ('deposit', 'withdraw')
),
grains AS (SELECT unnest(['hour', 'day']) AS grain)
SELECT grain, date_trunc(grain, created_at) AS bucket, user_id, app_id, currency, currency_match, reason, reason_category,
       reason_txn_type, CAST(NULL AS VARCHAR) AS transaction_status, sum(change) AS change, sum(ex_value) AS ex_value,
       count(*) AS txn_count
FROM npl CROSS JOIN grains
WHERE user_id IS NOT NULL AND app_id IS NOT NULL AND currency IS NOT NULL AND currency_match IS NOT NULL
  AND reason IS NOT NULL AND reason_category IS NOT NULL AND reason_txn_type IS NOT NULL
GROUP BY ALL
