WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT * FROM rental),
fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor WHERE film_id IN (SELECT film_id FROM film)),
rent AS (SELECT r.rental_id, i.film_id FROM r JOIN inventory i ON i.inventory_id = r.inventory_id),
pay AS (SELECT p.payment_id, p.amount, rent.film_id FROM p JOIN rent ON rent.rental_id = p.rental_id),
films AS (SELECT actor_id, count(*) AS films FROM fa GROUP BY actor_id),
rentals AS (SELECT fa.actor_id, count(*) AS rentals FROM rent JOIN fa ON fa.film_id = rent.film_id
            GROUP BY fa.actor_id),
revenue AS (SELECT fa.actor_id, sum(pay.amount) AS revenue
            FROM pay JOIN fa ON fa.film_id = pay.film_id GROUP BY fa.actor_id)
SELECT a.actor_id, a.first_name, a.last_name, coalesce(f.films, 0)::BIGINT AS films,
       coalesce(rt.rentals, 0)::BIGINT AS rentals, rv.revenue::DECIMAL(15,2) AS revenue
FROM actor a LEFT JOIN films f ON f.actor_id = a.actor_id
             LEFT JOIN rentals rt ON rt.actor_id = a.actor_id
             LEFT JOIN revenue rv ON rv.actor_id = a.actor_id
