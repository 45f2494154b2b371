WITH r AS (SELECT DISTINCT * FROM rental)
SELECT inventory_id, count(*)::BIGINT AS open_rentals, min(rental_date) AS first_open,
       max(rental_date) AS last_open
FROM r WHERE return_date IS NULL
GROUP BY inventory_id HAVING count(*) >= 2
