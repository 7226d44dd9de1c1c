WITH @@play_settlement@@
SELECT id, match_id, payout_status, prize, prize_currency FROM settled
