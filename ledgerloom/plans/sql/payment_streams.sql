WITH @@valued_payments@@, @@payment_streams@@
SELECT stream, id, app_id, status, currency, native, usd_value, ident_value FROM payment_streams
