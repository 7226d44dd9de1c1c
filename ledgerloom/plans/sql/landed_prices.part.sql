sheet AS (
    SELECT trim(TICKER) AS t, trim(DATE1) AS d, trim(CLOSEPRICE) AS p, trim(VOLUME) AS v, row_number() OVER () AS file_row
    FROM price_sheet
),
parsed AS (
    SELECT t AS ticker, CAST(try_strptime(d, '%d-%b-%Y') AS DATE) AS trade_date,
           CASE WHEN p = '' THEN NULL ELSE try_cast(p AS DOUBLE) END AS p_num,
           CASE WHEN v = '' THEN NULL ELSE try_cast(v AS DOUBLE) END AS v_num,
           p, v, file_row
    FROM sheet
),
accepted AS (
    SELECT ticker, trade_date,
           CAST(CASE WHEN p_num = 0 THEN NULL ELSE p_num END AS DECIMAL(18, 2)) AS close_price,
           CAST(CASE WHEN v_num = 0 THEN NULL ELSE v_num END AS BIGINT) AS volume, file_row
    FROM parsed
    WHERE ticker IS NOT NULL AND ticker <> '' AND trade_date IS NOT NULL
      AND (p = '' OR p_num IS NOT NULL) AND (v = '' OR v_num IS NOT NULL)
),
landed_prices AS (
    SELECT ticker, trade_date, close_price, volume FROM accepted
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_row DESC) = 1
)
