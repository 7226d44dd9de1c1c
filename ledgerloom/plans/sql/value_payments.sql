WITH @@valued_payments@@
SELECT id, app_id, type, status, status_label, currency, amount, ex_amount, ident_value, ts_start FROM valued_payments
