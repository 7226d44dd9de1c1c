WITH @@landed_prices@@,
per_date AS (SELECT trade_date, count(DISTINCT ticker) AS tickers_on_date FROM landed_prices GROUP BY trade_date),
firsts AS (SELECT ticker, min(trade_date) AS first_date FROM landed_prices GROUP BY ticker)
SELECT p.trade_date, p.tickers_on_date,
       (SELECT count(*) FROM firsts f WHERE f.first_date <= p.trade_date) AS tickers_seen,
       p.tickers_on_date >= 0.9 * (SELECT count(*) FROM firsts f WHERE f.first_date <= p.trade_date) AS passes
FROM per_date p
