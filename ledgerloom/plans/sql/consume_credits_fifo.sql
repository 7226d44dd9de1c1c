WITH @@ledger_rows@@,
debits AS (
    SELECT user_id, app_id, currency, sum(abs(change)) AS total_debit FROM typed_ledger WHERE reason_txn_type = 'debit'
    GROUP BY user_id, app_id, currency
),
credits AS (
    SELECT id, user_id, app_id, currency, change,
           sum(abs(change)) OVER (PARTITION BY user_id, app_id, currency ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM typed_ledger WHERE reason_txn_type = 'credit'
),
credit_out AS (
    SELECT c.id, c.user_id, c.app_id, c.currency, c.change,
           least(abs(c.change), greatest(c.cum - coalesce(d.total_debit, 0), 0)) AS remaining_credit
    FROM credits c LEFT JOIN debits d
      ON c.user_id = d.user_id AND c.app_id IS NOT DISTINCT FROM d.app_id AND c.currency = d.currency
)
SELECT id, user_id, app_id, currency, change, remaining_credit,
       CASE WHEN remaining_credit = 0 THEN 'Full' ELSE 'Partial' END AS consumption_status FROM credit_out
UNION ALL
SELECT id, user_id, app_id, currency, change, NULL, 'No' FROM typed_ledger WHERE reason_txn_type IS DISTINCT FROM 'credit'
