WITH RECURSIVE links AS (
  SELECT DISTINCT actor_id, film_id FROM film_actor
  WHERE actor_id IS NOT NULL AND film_id IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst
  FROM links a JOIN links b ON a.film_id = b.film_id
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
)
SELECT a.actor_id,
       least(a.actor_id, coalesce((SELECT min(dst) FROM reach WHERE src = a.actor_id),
                                  a.actor_id)) AS component_id
FROM actor a
