WITH @@match_gaps@@
SELECT app_id, game_type, room_id, matches, mean_gap, sd_gap, upper FROM gap_bands
