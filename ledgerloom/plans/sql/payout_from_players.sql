WITH @@play_settlement@@
SELECT id, match_id, game_status, provisional AS payout_status, playtime_seconds, CAST(settled_position AS INTEGER) AS position FROM payouts
