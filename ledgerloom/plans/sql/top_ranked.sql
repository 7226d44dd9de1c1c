WITH @@screen_ranks@@
SELECT trade_date, CAST(slot AS INTEGER) AS slot, ticker, gap_rank FROM (
    SELECT trade_date, ticker, gap_rank, row_number() OVER (PARTITION BY trade_date ORDER BY gap_rank, ticker) AS slot
    FROM ranked WHERE universe = 'all'
) WHERE slot <= 5
