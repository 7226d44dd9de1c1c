@@rate_grid@@,
@@play_settlement@@,
valued_plays AS (
    SELECT s.*,
        coalesce(s.hard_fee / rh.rate_close, 0.0) + coalesce(s.bonus_fee / rb.rate_close, 0.0) AS fee_usd,
        CASE WHEN s.prize_currency IN ('USD', 'ETH', 'XTZ', 'BOLT')
                  OR (s.prize_currency LIKE 'B%' AND substr(s.prize_currency, 2) IN ('USD', 'ETH', 'XTZ', 'BOLT'))
             THEN coalesce(coalesce(s.prize, 0.0) / rp.rate_close, 0.0) ELSE 0.0 END AS prize_usd,
        CASE WHEN s.prize_currency = 'soft' THEN coalesce(s.prize, 0.0) ELSE 0.0 END - coalesce(s.soft_fee, 0.0) AS soft_delta
    FROM settled s
    LEFT JOIN rate_grid rh ON rh.target = s.hard_currency AND rh.ts_start = time_bucket(INTERVAL 10 MINUTE, s.created_at)
    LEFT JOIN rate_grid rb ON rb.target = substr(s.bonus_currency, 2) AND rb.ts_start = time_bucket(INTERVAL 10 MINUTE, s.created_at)
    LEFT JOIN rate_grid rp ON rp.target = CASE WHEN s.prize_currency LIKE 'B%' AND substr(s.prize_currency, 2) IN ('USD', 'ETH', 'XTZ', 'BOLT') THEN substr(s.prize_currency, 2) ELSE s.prize_currency END
                          AND rp.ts_start = time_bucket(INTERVAL 10 MINUTE, s.ended_at)
),
economics AS (
    SELECT *, prize_usd - fee_usd AS usd_delta, (prize_usd - fee_usd) > 0 OR soft_delta > 0 AS earning_status FROM valued_plays
),
house AS (
    SELECT *,
        CASE WHEN match_id IS NOT NULL THEN -sum(usd_delta) OVER (PARTITION BY match_id) / count(*) OVER (PARTITION BY match_id) END AS house_usd,
        CASE WHEN match_id IS NOT NULL THEN -sum(soft_delta) OVER (PARTITION BY match_id) / count(*) OVER (PARTITION BY match_id) END AS house_soft
    FROM economics
)
