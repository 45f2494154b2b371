WITH r AS (SELECT DISTINCT * FROM rental), p AS (SELECT DISTINCT * FROM payment),
copies AS (SELECT r.rental_id, r.rental_date, r.return_date, i.store_id
           FROM r JOIN inventory i ON i.inventory_id = r.inventory_id),
events AS (
  SELECT store_id, rental_date::DATE AS day, 1 AS rentals, 0 AS returns, 0 AS payments,
         NULL::DECIMAL(15,2) AS amount FROM copies
  UNION ALL
  SELECT store_id, return_date::DATE, 0, 1, 0, NULL FROM copies WHERE return_date IS NOT NULL
  UNION ALL
  SELECT c.store_id, p.payment_date::DATE, 0, 0, 1, p.amount
  FROM p JOIN copies c ON c.rental_id = p.rental_id
)
SELECT store_id, day, sum(rentals)::BIGINT AS rentals, sum(returns)::BIGINT AS returns,
       sum(payments)::BIGINT AS payments, sum(amount)::DECIMAL(15,2) AS amount
FROM events GROUP BY store_id, day
