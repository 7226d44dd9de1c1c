WITH @@bucketed_rates@@,
@@ledger_rows@@,
bal AS (SELECT user_id, app_id, currency, currency_match, sum(change) AS balance FROM typed_ledger GROUP BY ALL),
newest AS (SELECT target, rate_close FROM bucketed_rates QUALIFY row_number() OVER (PARTITION BY target ORDER BY ts_start DESC, scraped_at DESC, id DESC) = 1)
SELECT b.user_id, b.app_id, b.currency, b.balance, coalesce(b.balance / n.rate_close, b.balance) AS ex_balance
FROM bal b LEFT JOIN newest n ON n.target = b.currency_match
