WITH RECURSIVE links AS (
  SELECT DISTINCT actor_id, film_id FROM film_actor
  WHERE actor_id IS NOT NULL AND film_id IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst
  FROM links a JOIN links b ON a.film_id = b.film_id WHERE a.actor_id <> b.actor_id
),
source AS (
  SELECT actor_id FROM links GROUP BY actor_id
  ORDER BY count(DISTINCT film_id) DESC, actor_id LIMIT 1
),
bfs(actor_id, d) AS (
  SELECT actor_id, 0 FROM source
  UNION
  SELECT e.dst, b.d + 1 FROM bfs b JOIN edges e ON e.src = b.actor_id
  WHERE b.d < (SELECT count(DISTINCT actor_id) FROM links)
)
SELECT a.actor_id, (SELECT min(d) FROM bfs WHERE bfs.actor_id = a.actor_id)::INTEGER AS distance
FROM actor a
