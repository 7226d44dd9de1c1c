bucketed_rates AS (
    SELECT base, target, time_bucket(INTERVAL 10 MINUTE, ts_start) AS ts_start,
           rate_open, rate_high, rate_low, rate_close, scraped_at, id
    FROM fx_quotes
    QUALIFY row_number() OVER (PARTITION BY base, target, time_bucket(INTERVAL 10 MINUTE, ts_start)
                               ORDER BY scraped_at DESC, id DESC) = 1
)
