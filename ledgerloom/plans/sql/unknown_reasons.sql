SELECT reason, count(*) AS row_count, min(created_at) AS first_seen_at
FROM money_ledger
WHERE app_id IN (SELECT app_id FROM tenant_apps)
  AND reason NOT IN ('deposit', 'withdraw', 'game_entry', 'game_win', 'game_refund', 'bonus_grant', 'daily_reward', 'admin_adjust', 'withdraw_fee', 'confiscate')
GROUP BY reason
