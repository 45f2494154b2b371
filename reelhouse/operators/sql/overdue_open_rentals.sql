WITH r AS (SELECT DISTINCT * FROM rental)
SELECT r.rental_id, r.customer_id, r.inventory_id, i.film_id, i.store_id,
       (datediff('day', r.rental_date::DATE, DATE '2024-12-31') - f.rental_duration)::INTEGER
         AS days_overdue
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
       JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NULL AND r.rental_date <= TIMESTAMP '2024-12-31 00:00:00'
  AND datediff('day', r.rental_date::DATE, DATE '2024-12-31') > f.rental_duration
