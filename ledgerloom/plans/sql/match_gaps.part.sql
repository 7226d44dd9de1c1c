@@play_settlement@@,
match_gaps AS (
    SELECT match_id, min(app_id) AS app_id, min(room_id) AS room_id, min(game_type) AS game_type,
           max(score) - min(score) AS gap, min(created_at) AS created_at, max(created_at) AS last_created_at
    FROM typed_plays WHERE game_status = '04. finished' AND fake_flag = 'normal'
    GROUP BY match_id
),
recent_gaps AS (
    SELECT match_id, min(app_id) AS app_id, min(room_id) AS room_id, min(game_type) AS game_type, max(score) - min(score) AS gap
    FROM typed_plays WHERE game_status = '04. finished' AND fake_flag = 'normal'
      AND created_at >= TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 30 DAY AND created_at <= TIMESTAMP '2024-01-31 12:00:00'
    GROUP BY match_id
),
gap_bands AS (
    SELECT app_id, game_type, room_id, count(*) AS matches, avg(gap) AS mean_gap, stddev_samp(gap) AS sd_gap,
           avg(gap) + 2 * stddev_samp(gap) AS upper
    FROM recent_gaps GROUP BY app_id, game_type, room_id HAVING count(*) > 5
)
