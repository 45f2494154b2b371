WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT * FROM rental),
paid AS (
  SELECT p.payment_id, p.amount, p.payment_date, i.film_id
  FROM p JOIN r ON r.rental_id = p.rental_id
         JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE i.film_id IN (SELECT film_id FROM film)
),
names AS (SELECT DISTINCT film_id, name FROM film_category)
SELECT (year(paid.payment_date) * 100 + month(paid.payment_date))::INTEGER AS year_month,
       n.name AS category, sum(paid.amount)::DECIMAL(15,2) AS revenue,
       count(*)::BIGINT AS payments
FROM paid JOIN names n ON n.film_id = paid.film_id
GROUP BY ALL
