WITH cats AS (SELECT DISTINCT film_id, name AS category FROM film_category),
cast_text AS (
  SELECT fa.film_id,
         string_agg(a.first_name || ' ' || a.last_name, ', '
                    ORDER BY a.first_name || ' ' || a.last_name) AS actors
  FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id
  GROUP BY fa.film_id
)
SELECT f.film_id AS FID, f.title, f.description, c.category, f.rental_rate AS price, f.length,
       f.rating, t.actors
FROM film f LEFT JOIN cats c ON c.film_id = f.film_id
            LEFT JOIN cast_text t ON t.film_id = f.film_id
