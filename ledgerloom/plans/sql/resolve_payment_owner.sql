WITH current_payments AS (
    SELECT * FROM (SELECT DISTINCT * FROM wallet_payments)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), @@payment_owners@@
SELECT id, app_id, type, ident_value, owner_user_id, resolved FROM payment_owners
