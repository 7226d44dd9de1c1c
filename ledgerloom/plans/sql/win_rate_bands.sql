WITH @@play_settlement@@,
rates AS (
    SELECT app_id, user_id, game_type, fake_flag, count(*) AS games,
           count(*) FILTER (WHERE payout_status = 'win') / count(*) AS win_rate
    FROM settled WHERE game_status = '04. finished' AND payout_status IN ('win', 'no_win')
    GROUP BY app_id, user_id, game_type, fake_flag
)
SELECT app_id, game_type, fake_flag, sum(games)::BIGINT AS total_games, count(*) AS users, avg(win_rate) AS mean_rate,
       stddev_samp(win_rate) AS sd_rate, avg(win_rate) - 2 * stddev_samp(win_rate) AS lower, avg(win_rate) + 2 * stddev_samp(win_rate) AS upper
FROM rates WHERE games >= 5 GROUP BY app_id, game_type, fake_flag
