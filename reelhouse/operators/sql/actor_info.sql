WITH names AS (SELECT category_id, min(name) AS category FROM film_category GROUP BY category_id),
titled AS (
  SELECT DISTINCT fa.actor_id, fa.film_id, fc.category_id, f.title
  FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = fa.film_id
  JOIN film f ON f.film_id = fa.film_id
  WHERE f.title IS NOT NULL
),
entries AS (
  SELECT t.actor_id, n.category,
         n.category || ': ' || string_agg(t.title, ', '
           ORDER BY lower(strip_accents(t.title)), t.title, t.film_id) AS entry
  FROM titled t JOIN names n ON n.category_id = t.category_id
  GROUP BY t.actor_id, t.category_id, n.category
),
per_actor AS (
  SELECT actor_id, string_agg(entry, '; ' ORDER BY category, entry) AS film_info
  FROM (SELECT DISTINCT actor_id, category, entry FROM entries)
  GROUP BY actor_id
)
SELECT a.actor_id, a.first_name, a.last_name, pa.film_info
FROM actor a LEFT JOIN per_actor pa ON pa.actor_id = a.actor_id
