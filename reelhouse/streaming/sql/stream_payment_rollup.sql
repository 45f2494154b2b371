WITH p AS (SELECT DISTINCT * FROM payment),
sums AS (
  SELECT (year(payment_date) * 100 + month(payment_date))::INTEGER AS year_month, customer_id,
         count(*)::BIGINT AS total_payments, sum(amount)::DECIMAL(15,2) AS total_amount,
         sum(amount * 100)::HUGEINT AS cents
  FROM p GROUP BY ALL
)
SELECT year_month, customer_id, total_payments, total_amount,
       ((sign(cents) * ((2 * abs(cents) + total_payments) // (2 * total_payments)))
         ::DECIMAL(18,0) * 0.01)::DECIMAL(10,2) AS avg_payment
FROM sums
