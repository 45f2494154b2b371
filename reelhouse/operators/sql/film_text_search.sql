WITH words AS (
  SELECT film_id,
         list_concat(coalesce(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'), []),
                     coalesce(regexp_extract_all(lower(description), '[\p{L}\p{N}]+'), []))
           AS words
  FROM film
),
matched AS (
  SELECT film_id,
         (list_contains(words, 'ka')::INTEGER + list_contains(words, 'lomi')::INTEGER
          + list_contains(words, 'dar')::INTEGER)::INTEGER AS matched
  FROM words
)
SELECT film_id, matched FROM matched WHERE matched > 0
