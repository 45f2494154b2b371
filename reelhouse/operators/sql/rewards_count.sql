WITH p AS (SELECT DISTINCT * FROM payment),
winners AS (
  SELECT customer_id FROM p
  WHERE payment_date >= TIMESTAMP '2024-11-01 00:00:00'
    AND payment_date < TIMESTAMP '2024-12-01 00:00:00'
  GROUP BY customer_id
  HAVING count(*) > 2 AND sum(amount) > 10.00
)
SELECT count(*) AS rewarded_customers
FROM (SELECT DISTINCT * FROM patron) c
WHERE c.customer_id IN (SELECT customer_id FROM winners)
