current_users AS (
    SELECT user_id, company_id FROM players QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, flags DESC) = 1
),
owner_candidates AS (
    SELECT DISTINCT p.id, i.user_id
    FROM current_payments p
    JOIN player_idents i ON i.ident_value = p.ident_value
    JOIN current_users u ON u.user_id = i.user_id
    JOIN tenant_apps a ON a.company_id = u.company_id AND a.app_id = p.app_id
),
candidate_counts AS (SELECT id, count(*) AS n, max(user_id) AS only_user FROM owner_candidates GROUP BY id),
evidenced AS (
    SELECT c.id, max(c.user_id) AS user_id
    FROM owner_candidates c JOIN current_payments p ON p.id = c.id
    WHERE EXISTS (SELECT 1 FROM money_ledger l WHERE l.user_id = c.user_id AND l.app_id = p.app_id AND l.reason = p.type)
    GROUP BY c.id
),
payment_owners AS (
    SELECT p.id, p.app_id, p.type, p.ident_value,
        CASE WHEN k.n IS NULL THEN 'NA' WHEN k.n = 1 THEN k.only_user ELSE e.user_id END AS owner_user_id,
        CASE WHEN k.n IS NULL OR k.n = 1 THEN true ELSE e.user_id IS NOT NULL END AS resolved
    FROM current_payments p LEFT JOIN candidate_counts k ON k.id = p.id LEFT JOIN evidenced e ON e.id = p.id
)
