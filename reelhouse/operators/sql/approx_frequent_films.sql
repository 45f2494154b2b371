WITH r AS (SELECT DISTINCT * FROM rental),
per_film AS (
  SELECT i.film_id, count(*) AS rentals
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id
)
SELECT film_id, rentals::BIGINT AS rentals FROM per_film
WHERE rentals >= 0.01 * (SELECT sum(rentals) FROM per_film)
