WITH @@play_settlement@@
SELECT id, flags, game_status, fake_flag FROM typed_plays
