WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT * FROM rental),
paid AS (
  SELECT p.payment_id, p.rental_id, p.amount, p.payment_date, i.store_id
  FROM p JOIN r ON r.rental_id = p.rental_id
         JOIN inventory i ON i.inventory_id = r.inventory_id
)
SELECT (year(payment_date) * 100 + month(payment_date))::INTEGER AS year_month, store_id,
       sum(amount)::DECIMAL(15,2) AS revenue, count(*)::BIGINT AS payments,
       count(DISTINCT rental_id)::BIGINT AS rentals
FROM paid GROUP BY ALL
