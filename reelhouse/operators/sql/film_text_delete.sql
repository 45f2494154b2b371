SELECT film_id, title, description FROM film
WHERE film_id NOT IN (SELECT old_film_id FROM film_change
                      WHERE op = 'D' AND old_film_id IS NOT NULL)
