WITH cm AS (
    SELECT CASE WHEN currency LIKE 'B%' AND substr(currency, 2) IN ('USD', 'ETH', 'XTZ', 'BOLT') THEN substr(currency, 2) ELSE currency END AS currency_match,
           created_at FROM money_ledger
),
fl AS (SELECT currency_match, min(created_at) AS first_ledger_at FROM cm WHERE currency_match <> 'soft' GROUP BY currency_match),
fr AS (SELECT target, min(ts_start) AS first_rate_at FROM fx_quotes GROUP BY target)
SELECT fl.currency_match, fl.first_ledger_at, fr.first_rate_at,
       fl.first_ledger_at > coalesce(fr.first_rate_at, TIMESTAMP '2024-01-31 12:00:00') AS is_covered
FROM fl LEFT JOIN fr ON fr.target = fl.currency_match
