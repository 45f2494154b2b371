WITH r AS (SELECT DISTINCT * FROM rental), p AS (SELECT DISTINCT * FROM payment),
ra AS (
  SELECT customer_id, min(rental_date) AS first_rental, max(rental_date) AS last_rental,
         count(*) AS rentals, count(*) FILTER (WHERE return_date IS NULL) AS open_rentals
  FROM r GROUP BY customer_id
),
pa AS (SELECT customer_id, sum(amount) AS spend, max(payment_date) AS last_payment
       FROM p GROUP BY customer_id)
SELECT c.customer_id, ra.first_rental, ra.last_rental, coalesce(ra.rentals, 0)::BIGINT AS rentals,
       coalesce(ra.open_rentals, 0)::BIGINT AS open_rentals,
       coalesce(pa.spend, 0)::DECIMAL(15,2) AS spend, pa.last_payment
FROM patron c LEFT JOIN ra ON ra.customer_id = c.customer_id
              LEFT JOIN pa ON pa.customer_id = c.customer_id
