WITH wallets AS (
    SELECT ident_value, ident_type, min(created_at) AS created_at FROM player_idents WHERE ident_type LIKE 'web3%' GROUP BY ident_value, ident_type
),
funded AS (SELECT DISTINCT ident_value FROM wallet_payments WHERE type = 'deposit' AND status = 3)
SELECT CAST(w.created_at AS DATE) AS wallet_date, w.ident_type, count(DISTINCT w.ident_value) AS new_wallets,
       CAST(sum(CASE WHEN f.ident_value IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS funded_wallets
FROM wallets w LEFT JOIN funded f ON f.ident_value = w.ident_value
GROUP BY ALL
