SELECT film_id, title, description FROM film
UNION ALL
SELECT new_film_id, new_title, new_description
FROM (SELECT DISTINCT * FROM film_change) WHERE op = 'I'
