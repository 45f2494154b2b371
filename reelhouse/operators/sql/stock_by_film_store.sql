WITH flagged AS (
  SELECT i.film_id, i.store_id,
         EXISTS (SELECT 1 FROM rental r
                 WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS is_out
  FROM inventory i
)
SELECT film_id, store_id, count(*)::BIGINT AS copies,
       count(*) FILTER (WHERE NOT is_out)::BIGINT AS in_stock,
       count(*) FILTER (WHERE is_out)::BIGINT AS "out"
FROM flagged GROUP BY film_id, store_id
