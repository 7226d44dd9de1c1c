ledger_rows AS (
    SELECT DISTINCT ON (id) * FROM money_ledger ORDER BY id
),
typed_ledger AS (
    SELECT *,
        CASE WHEN currency LIKE 'B%' AND substr(currency, 2) IN ('USD', 'ETH', 'XTZ', 'BOLT') THEN substr(currency, 2) ELSE currency END AS currency_match,
        CASE WHEN reason IN ('deposit', 'game_win', 'game_refund', 'bonus_grant', 'daily_reward') THEN 'credit'
             WHEN reason IN ('withdraw', 'game_entry', 'withdraw_fee', 'confiscate') THEN 'debit'
             WHEN reason = 'admin_adjust' THEN 'neutral' END AS reason_txn_type,
        CASE WHEN reason IN ('game_entry', 'game_win', 'game_refund') THEN 'game'
             WHEN reason IN ('deposit', 'withdraw', 'bonus_grant', 'daily_reward', 'admin_adjust', 'withdraw_fee', 'confiscate') THEN reason END AS reason_category
    FROM ledger_rows
)
