current_plays AS (
    SELECT * FROM (SELECT DISTINCT * FROM game_plays)
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)
        AND count(*) OVER (PARTITION BY id, updated_at) = 1
)
