WITH r AS (SELECT DISTINCT * FROM rental)
SELECT i.store_id, count(*)::BIGINT AS rentals,
       count(*) FILTER (WHERE r.return_date IS NULL)::BIGINT AS open_rentals,
       count(DISTINCT r.customer_id)::BIGINT AS customers
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.store_id
