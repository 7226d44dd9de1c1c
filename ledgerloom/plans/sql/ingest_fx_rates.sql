WITH @@bucketed_rates@@
SELECT base, target, ts_start, rate_open, rate_high, rate_low, rate_close, scraped_at, id FROM bucketed_rates
