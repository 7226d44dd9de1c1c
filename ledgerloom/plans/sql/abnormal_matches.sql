WITH @@match_gaps@@,
abnormal AS (
    SELECT g.match_id, g.gap, b.upper FROM match_gaps g
    JOIN gap_bands b ON b.app_id = g.app_id AND b.game_type = g.game_type AND b.room_id = g.room_id
    WHERE g.gap > b.upper
)
SELECT p.id, p.match_id, p.user_id, p.app_id, p.room_id, CAST(a.gap AS BIGINT) AS gap, a.upper
FROM typed_plays p JOIN abnormal a ON a.match_id = p.match_id
