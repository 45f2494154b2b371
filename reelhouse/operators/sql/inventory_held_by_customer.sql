WITH r AS (SELECT DISTINCT * FROM rental),
o AS (
  SELECT inventory_id, count(*) AS n, min(customer_id) AS holder
  FROM r WHERE return_date IS NULL GROUP BY inventory_id
)
SELECT i.inventory_id, CASE WHEN o.n = 1 THEN o.holder END AS customer_id,
       coalesce(o.n, 0)::BIGINT AS open_rentals
FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id
