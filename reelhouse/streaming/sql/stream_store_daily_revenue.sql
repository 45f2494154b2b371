WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT * FROM rental)
SELECT p.payment_date::DATE AS day, i.store_id, sum(p.amount)::DECIMAL(15,2) AS revenue,
       count(*)::BIGINT AS payments
FROM p JOIN r ON r.rental_id = p.rental_id
       JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY ALL
