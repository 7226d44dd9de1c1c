WITH @@play_values@@
SELECT id, match_id, house_usd, house_soft FROM house
