@@rate_grid@@,
current_payments AS (
    SELECT * FROM (SELECT DISTINCT * FROM wallet_payments)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
valued_payments AS (
    SELECT p.*,
        CASE WHEN p.type = 'deposit' THEN CASE p.status WHEN 0 THEN 'not processed' WHEN 2 THEN 'rejected' WHEN 3 THEN 'processed' ELSE 'unknown' END
             WHEN p.type = 'withdraw' THEN CASE p.status WHEN 0 THEN 'requested' WHEN 1 THEN 'approved' WHEN 2 THEN 'rejected' WHEN 3 THEN 'processed'
                                                         WHEN 4 THEN 'paypal pending' WHEN 6 THEN 'confiscate' ELSE 'unknown' END
             ELSE 'unknown' END AS status_label,
        g.rate_close AS rate,
        coalesce(p.amount / g.rate_close, p.amount) AS ex_amount,
        time_bucket(INTERVAL 10 MINUTE, p.updated_at) AS ts_start
    FROM current_payments p
    LEFT JOIN rate_grid g
      ON g.target = CASE WHEN p.currency LIKE 'B%' AND substr(p.currency, 2) IN ('USD', 'ETH', 'XTZ', 'BOLT') THEN substr(p.currency, 2) ELSE p.currency END
     AND g.ts_start = time_bucket(INTERVAL 10 MINUTE, coalesce(CASE WHEN p.type = 'withdraw' THEN p.decided_at WHEN p.type = 'deposit' THEN p.updated_at END,
                                                               TIMESTAMP '2024-01-31 12:00:00'))
)
