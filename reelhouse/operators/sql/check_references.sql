SELECT 'store.manager_staff_id' AS child, 'staff.staff_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT manager_staff_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM store) WHERE manager_staff_id IS NOT NULL AND manager_staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL
SELECT 'store.address_id' AS child, 'address.address_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT address_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM store) WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address)
UNION ALL
SELECT 'staff.address_id' AS child, 'address.address_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT address_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM staff) WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address)
UNION ALL
SELECT 'patron.address_id' AS child, 'address.address_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT address_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM patron) WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address)
UNION ALL
SELECT 'staff.store_id' AS child, 'store.store_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT store_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM staff) WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store)
UNION ALL
SELECT 'patron.store_id' AS child, 'store.store_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT store_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM patron) WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store)
UNION ALL
SELECT 'inventory.store_id' AS child, 'store.store_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT store_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM inventory) WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store)
UNION ALL
SELECT 'inventory.film_id' AS child, 'film.film_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT film_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM inventory) WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film)
UNION ALL
SELECT 'film_category.film_id' AS child, 'film.film_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT film_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM film_category) WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film)
UNION ALL
SELECT 'film_actor.film_id' AS child, 'film.film_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT film_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM film_actor) WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film)
UNION ALL
SELECT 'film_actor.actor_id' AS child, 'actor.actor_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT actor_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM film_actor) WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor)
UNION ALL
SELECT 'rental.inventory_id' AS child, 'inventory.inventory_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT inventory_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM rental) WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory)
UNION ALL
SELECT 'rental.customer_id' AS child, 'patron.customer_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT customer_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM rental) WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron)
UNION ALL
SELECT 'payment.customer_id' AS child, 'patron.customer_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT customer_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM payment) WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron)
UNION ALL
SELECT 'rental.staff_id' AS child, 'staff.staff_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT staff_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM rental) WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL
SELECT 'payment.staff_id' AS child, 'staff.staff_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT staff_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM payment) WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL
SELECT 'payment.rental_id' AS child, 'rental.rental_id' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT rental_id)::BIGINT AS orphan_values
FROM (SELECT DISTINCT * FROM payment) WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental)
