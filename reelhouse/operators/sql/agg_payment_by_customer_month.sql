-- star
, six_places AS (
  SELECT *, sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS q6
  FROM agg_payment_by_customer_month
)
SELECT year_month, customer_key, total_payments, total_amount,
       ((sign(q6) * ((abs(q6) + 5000) // 10000))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2)
         AS avg_payment
FROM six_places
