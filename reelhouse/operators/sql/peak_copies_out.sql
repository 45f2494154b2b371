WITH held AS (
  SELECT DISTINCT inventory_id, film_id, store_id, rental_date AS a,
         coalesce(return_date, TIMESTAMP '9999-12-31 00:00:00') AS b
  FROM rental JOIN inventory USING (inventory_id)
),
moments AS (SELECT DISTINCT film_id, store_id, a AS moment FROM held WHERE b > a),
counts AS (
  SELECT m.film_id, m.store_id, m.moment, count(DISTINCT h.inventory_id) AS out
  FROM moments m JOIN held h ON h.film_id = m.film_id AND h.store_id = m.store_id
                            AND h.a <= m.moment AND h.b > m.moment
  GROUP BY ALL
),
peaks AS (
  SELECT film_id, store_id, out, moment FROM counts
  QUALIFY row_number() OVER (PARTITION BY film_id, store_id ORDER BY out DESC, moment) = 1
)
SELECT i.film_id, i.store_id, i.copies, coalesce(p.out, 0) AS peak_out, p.moment AS peak_at
FROM (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL) i
LEFT JOIN peaks p USING (film_id, store_id)
