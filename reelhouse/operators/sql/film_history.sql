WITH events AS (SELECT DISTINCT * FROM film_change),
states AS (
  SELECT film_id, NULL AS seq, NULL AS moment, true AS listed, title, description FROM film
  UNION ALL
  SELECT new_film_id, seq, changed_at, true, new_title, new_description FROM events
  WHERE op IN ('I', 'U') AND new_film_id IS NOT NULL
  UNION ALL
  SELECT old_film_id, seq, changed_at, false, NULL, NULL FROM events
  WHERE old_film_id IS NOT NULL
    AND (op = 'D' OR op = 'U' AND new_film_id IS DISTINCT FROM old_film_id)
),
compared AS (
  SELECT *, lag((listed, title, description)) OVER seqs AS was FROM states
  WINDOW seqs AS (PARTITION BY film_id ORDER BY seq NULLS FIRST)
),
turns AS (
  SELECT *, lead(moment) OVER (PARTITION BY film_id ORDER BY seq NULLS FIRST) AS next_at FROM compared
  WHERE coalesce(was, (false, NULL, NULL)) IS DISTINCT FROM (listed, title, description)
)
SELECT film_id, seq AS from_seq, title, description, moment AS valid_from, next_at AS valid_to
FROM turns WHERE listed
