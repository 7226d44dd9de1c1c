WITH @@play_settlement@@
SELECT match_id, fake_flag, game_status,
       max(n_status) AS n_statuses, max(match_end) AS last_ended_at, count(*) AS play_count
FROM (SELECT *, count(DISTINCT game_status) OVER (PARTITION BY match_id, fake_flag) AS n_status,
             max(ended_at) OVER (PARTITION BY match_id, fake_flag) AS match_end FROM typed_plays)
GROUP BY match_id, fake_flag, game_status
