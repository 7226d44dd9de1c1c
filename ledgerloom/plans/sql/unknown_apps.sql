WITH a AS (SELECT DISTINCT app_id FROM game_plays WHERE app_id IS NOT NULL),
f AS (
    SELECT app_id, app_id IN (SELECT app_id FROM tenant_apps) AS in_apps, app_id IN (SELECT app_id FROM game_rooms) AS in_rooms FROM a
)
SELECT app_id, in_apps, in_rooms FROM f WHERE NOT in_apps OR NOT in_rooms
