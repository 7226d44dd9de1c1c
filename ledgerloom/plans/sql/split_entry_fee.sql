WITH @@play_settlement@@
SELECT id, soft_currency, soft_fee, bonus_currency, bonus_fee, hard_currency, hard_fee, original_currency, original_fee, game_type
FROM typed_plays
