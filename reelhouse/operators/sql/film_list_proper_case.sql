WITH cats AS (SELECT DISTINCT film_id, name AS category FROM film_category),
names AS (
  SELECT fa.film_id,
         upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2)) || ' '
           || upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2)) AS entry
  FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id
),
cast_text AS (
  SELECT film_id, string_agg(entry, ', ' ORDER BY entry) AS actors FROM names GROUP BY film_id
)
SELECT f.film_id AS FID, f.title, f.description, c.category, f.rental_rate AS price, f.length,
       f.rating, t.actors
FROM film f LEFT JOIN cats c ON c.film_id = f.film_id
            LEFT JOIN cast_text t ON t.film_id = f.film_id
