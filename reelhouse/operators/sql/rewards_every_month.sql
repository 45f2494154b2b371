WITH p AS (SELECT DISTINCT * FROM payment)
SELECT (year(payment_date) * 100 + month(payment_date))::INTEGER AS year_month, customer_id,
       count(*)::BIGINT AS payments, sum(amount)::DECIMAL(15,2) AS amount
FROM p GROUP BY ALL
HAVING count(*) > 2 AND sum(amount) > 10.00
