WITH @@screen_ranks@@
SELECT trade_date, universe, ticker, price_gap, gap_rank FROM ranked
