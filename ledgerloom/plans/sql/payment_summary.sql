WITH @@valued_payments@@
SELECT app_id, type, status_label, currency, agent, CAST(created_at AS DATE) AS created_date, CAST(decided_at AS DATE) AS decided_date,
       count(DISTINCT id) AS payments, sum(amount) AS amount, sum(ex_amount) AS ex_amount
FROM valued_payments GROUP BY ALL
