WITH elems AS (
    SELECT id, updated_at, unnest(coalesce(CASE WHEN json_valid(entry_fee) THEN try(from_json(entry_fee, '[{"currency":"VARCHAR","amount":"DOUBLE"}]')) END, [])) AS e
    FROM game_plays
),
firsts AS (
    SELECT e.currency AS currency, id, updated_at FROM elems WHERE e.currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.currency ORDER BY updated_at, id) = 1
)
SELECT currency, id AS first_play_id, updated_at AS first_updated_at,
       CAST((currency = 'soft')::INT + (currency IN ('USD', 'ETH', 'XTZ', 'BOLT'))::INT
            + (currency LIKE 'B%' AND substr(currency, 2) IN ('USD', 'ETH', 'XTZ', 'BOLT'))::INT AS INTEGER) AS n_classes
FROM firsts
