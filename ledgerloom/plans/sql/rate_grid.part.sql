@@bucketed_rates@@,
pair_first AS (
    SELECT base, target, min(ts_start) AS first_slot FROM bucketed_rates GROUP BY base, target
),
slots AS (
    SELECT p.base, p.target, unnest(generate_series(p.first_slot, TIMESTAMP '2024-01-31 19:00:00', INTERVAL 10 MINUTE)) AS ts_start
    FROM pair_first p
),
rate_grid AS (
    SELECT s.base, s.target, s.ts_start,
           last_value(b.rate_open IGNORE NULLS) OVER w AS rate_open,
           last_value(b.rate_high IGNORE NULLS) OVER w AS rate_high,
           last_value(b.rate_low IGNORE NULLS) OVER w AS rate_low,
           last_value(b.rate_close IGNORE NULLS) OVER w AS rate_close,
           b.id IS NULL AS is_filled,
           CAST(date_diff('minute', (SELECT min(first_slot) FROM pair_first), s.ts_start) / 10 + 1 AS BIGINT) AS time_slice_index
    FROM slots s LEFT JOIN bucketed_rates b USING (base, target, ts_start)
    WINDOW w AS (PARTITION BY s.base, s.target ORDER BY s.ts_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
