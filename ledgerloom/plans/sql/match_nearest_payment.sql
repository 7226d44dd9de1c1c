WITH @@ledger_rows@@,
current_payments AS (
    SELECT * FROM (SELECT DISTINCT * FROM wallet_payments)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
l AS (SELECT id, user_id, reason, created_at FROM ledger_rows WHERE reason IN ('deposit', 'withdraw')),
cand AS (
    SELECT l.id AS ledger_id, p.id AS payment_id, p.created_at AS p_at,
           date_diff('microsecond', l.created_at, p.created_at) AS gap_us
    FROM l
    JOIN (SELECT DISTINCT user_id, ident_value FROM player_idents) i ON i.user_id = l.user_id
    JOIN current_payments p ON p.ident_value = i.ident_value AND p.type = l.reason
    WHERE abs(date_diff('microsecond', l.created_at, p.created_at)) <= 600000000
),
best AS (
    SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY ledger_id ORDER BY abs(gap_us), p_at, payment_id) = 1
)
SELECT l.id AS ledger_id, l.user_id, l.reason, b.payment_id, CAST(date_diff('second', l.created_at, b.p_at) AS BIGINT) AS gap_seconds
FROM l LEFT JOIN best b ON b.ledger_id = l.id
