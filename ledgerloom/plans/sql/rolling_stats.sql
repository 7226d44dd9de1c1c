WITH @@landed_prices@@,
ns AS (SELECT unnest([20, 50, 100]) AS n),
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn FROM landed_prices),
win AS (
    SELECT a.ticker, a.trade_date, CAST(ns.n AS INTEGER) AS n,
           avg(CAST(b.close_price AS DOUBLE)) AS avg_price, avg(CAST(b.volume AS DOUBLE)) AS avg_volume,
           median(CAST(b.volume AS DOUBLE)) AS median_volume, count(b.close_price) AS n_prices
    FROM numbered a CROSS JOIN ns
    JOIN numbered b ON b.ticker = a.ticker AND b.rn BETWEEN a.rn - ns.n + 1 AND a.rn
    GROUP BY a.ticker, a.trade_date, ns.n
)
SELECT ticker, trade_date, n, avg_price, avg_volume, median_volume,
       coalesce(median_volume >= 100000, false) AS is_volume_ok,
       coalesce(median_volume >= 100000, false) AND n_prices = n AS is_tradeable
FROM win
