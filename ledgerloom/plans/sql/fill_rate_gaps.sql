WITH @@rate_grid@@
SELECT base, target, ts_start, rate_open, rate_high, rate_low, rate_close, is_filled, time_slice_index FROM rate_grid
