-- star
, rentals AS (
  SELECT customer_key, count(*)::BIGINT AS rental_count FROM fact_rental GROUP BY customer_key
),
payments AS (
  SELECT fp.customer_key, sum(fp.amount)::DECIMAL(15,2) AS paid, max(dd.full_date) AS last_day,
         sum(fp.amount * 100)::HUGEINT AS cents, count(*)::HUGEINT AS n
  FROM fact_payment fp LEFT JOIN dim_date dd ON dd.date_id = fp.payment_date_id
  GROUP BY fp.customer_key
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city, c.country,
       coalesce(r.rental_count, 0)::BIGINT AS rental_count, p.paid AS lifetime_value,
       p.last_day AS last_payment_date,
       CASE WHEN p.n > 0 THEN ((sign(p.cents) * ((2 * abs(p.cents) * 10000 + p.n) // (2 * p.n)))
            ::DECIMAL(18,0) * 0.000001) END::DECIMAL(9,6) AS avg_payment
FROM dim_customer c
LEFT JOIN rentals r ON r.customer_key = c.customer_key
LEFT JOIN payments p ON p.customer_key = c.customer_key
