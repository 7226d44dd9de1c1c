WITH @@play_values@@
SELECT id, match_id, fee_usd, prize_usd, usd_delta, soft_delta, earning_status FROM economics
