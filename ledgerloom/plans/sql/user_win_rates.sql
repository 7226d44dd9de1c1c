WITH @@play_settlement@@
SELECT app_id, user_id, game_type, fake_flag, count(*) AS games, count(*) FILTER (WHERE payout_status = 'win') AS wins,
       count(*) FILTER (WHERE payout_status = 'win') / count(*) AS win_rate
FROM settled WHERE game_status = '04. finished' AND payout_status IN ('win', 'no_win')
GROUP BY app_id, user_id, game_type, fake_flag
