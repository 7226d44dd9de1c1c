WITH @@landed_prices@@,
ext AS (
    SELECT a.ticker, a.trade_date, a.close_price,
       (SELECT max(b.close_price) FROM landed_prices b WHERE b.ticker = a.ticker AND b.trade_date BETWEEN a.trade_date - INTERVAL 1 YEAR AND a.trade_date) AS high_close,
       (SELECT min(b.trade_date) FROM landed_prices b WHERE b.ticker = a.ticker AND b.trade_date BETWEEN a.trade_date - INTERVAL 1 YEAR AND a.trade_date
           AND b.close_price = (SELECT max(c.close_price) FROM landed_prices c WHERE c.ticker = a.ticker AND c.trade_date BETWEEN a.trade_date - INTERVAL 1 YEAR AND a.trade_date)) AS high_date,
       (SELECT min(b.close_price) FROM landed_prices b WHERE b.ticker = a.ticker AND b.trade_date BETWEEN a.trade_date - INTERVAL 1 YEAR AND a.trade_date) AS low_close,
       (SELECT min(b.trade_date) FROM landed_prices b WHERE b.ticker = a.ticker AND b.trade_date BETWEEN a.trade_date - INTERVAL 1 YEAR AND a.trade_date
           AND b.close_price = (SELECT min(c.close_price) FROM landed_prices c WHERE c.ticker = a.ticker AND c.trade_date BETWEEN a.trade_date - INTERVAL 1 YEAR AND a.trade_date)) AS low_date
    FROM landed_prices a
)
SELECT ticker, trade_date,
       low_date > high_date AND close_price > CAST(1.06 AS DECIMAL(4, 2)) * low_close AS is_boh_ok,
       close_price * CAST(1.12 AS DECIMAL(4, 2)) < high_close AS is_ath_ok
FROM ext
