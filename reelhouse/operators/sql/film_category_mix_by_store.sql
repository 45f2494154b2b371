WITH r AS (SELECT DISTINCT * FROM rental),
rented AS (
  SELECT r.rental_id, i.store_id, i.film_id
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE i.film_id IN (SELECT film_id FROM film)
),
totals AS (SELECT store_id, count(*) AS n FROM rented GROUP BY store_id),
names AS (SELECT DISTINCT film_id, name FROM film_category),
mix AS (
  SELECT x.store_id, c.name AS category, count(*) AS rentals
  FROM rented x JOIN names c ON c.film_id = x.film_id
  GROUP BY x.store_id, c.name
)
SELECT m.store_id, m.category, m.rentals::BIGINT AS rentals,
       (((2 * m.rentals * 10000 + t.n) // (2 * t.n))::DECIMAL(18,0) * 0.0001)::DECIMAL(7,4)
         AS share
FROM mix m JOIN totals t ON t.store_id = m.store_id
