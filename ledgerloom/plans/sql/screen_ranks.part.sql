@@landed_prices@@,
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn FROM landed_prices),
avg20 AS (
    SELECT a.ticker, a.trade_date, a.close_price, avg(CAST(b.close_price AS DOUBLE)) AS avg_price
    FROM numbered a JOIN numbered b ON b.ticker = a.ticker AND b.rn BETWEEN a.rn - 19 AND a.rn
    GROUP BY a.ticker, a.trade_date, a.close_price
),
per_date AS (SELECT trade_date, count(DISTINCT ticker) AS n FROM landed_prices GROUP BY trade_date),
firsts AS (SELECT ticker, min(trade_date) AS first_date FROM landed_prices GROUP BY ticker),
gated AS (
    SELECT p.trade_date FROM per_date p
    WHERE p.n >= 0.9 * (SELECT count(*) FROM firsts f WHERE f.first_date <= p.trade_date)
),
gaps AS (
    SELECT a.trade_date, a.ticker, CAST(a.close_price AS DOUBLE) / nullif(a.avg_price, 0) - 1 AS price_gap, i.type, i.category
    FROM avg20 a LEFT JOIN instruments i ON i.ticker = a.ticker
    WHERE a.trade_date IN (SELECT trade_date FROM gated)
),
universes AS (
    SELECT * FROM (VALUES ('all'), ('etf_equity'), ('etf_metal'), ('etf_any'), ('nifty50'), ('niftynext50'), ('both_indices'), ('etf_equity_and_indices')) u(universe)
),
membership AS (
    SELECT g.trade_date, u.universe, g.ticker, g.price_gap,
        coalesce(CASE u.universe
            WHEN 'all' THEN true
            WHEN 'etf_equity' THEN g.type = 'ETF' AND g.category = 'EQUITY'
            WHEN 'etf_metal' THEN g.type = 'ETF' AND g.category IN ('GOLD', 'SILVER')
            WHEN 'etf_any' THEN g.type = 'ETF'
            WHEN 'nifty50' THEN g.category = 'NIFTY50'
            WHEN 'niftynext50' THEN g.category = 'NIFTYNEXT50'
            WHEN 'both_indices' THEN g.category IN ('NIFTY50', 'NIFTYNEXT50')
            ELSE (g.type = 'ETF' AND g.category = 'EQUITY') OR g.category IN ('NIFTY50', 'NIFTYNEXT50') END, false) AS member
    FROM gaps g CROSS JOIN universes u
),
ranked AS (
    SELECT trade_date, universe, ticker, price_gap,
        CAST(CASE WHEN member AND price_gap IS NOT NULL
                  THEN rank() OVER (PARTITION BY trade_date, universe, (member AND price_gap IS NOT NULL) ORDER BY price_gap)
                  ELSE count(*) FILTER (WHERE member AND price_gap IS NOT NULL) OVER (PARTITION BY trade_date, universe) + 1 END AS INTEGER) AS gap_rank
    FROM membership
)
