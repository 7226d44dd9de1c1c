SELECT DISTINCT ident_value, 'payment wallet missing from identities' AS finding
FROM wallet_payments WHERE ident_value NOT IN (SELECT ident_value FROM player_idents)
