SELECT 'store' AS table_name, 'store_id' AS key_columns, store_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM store WHERE store_id IS NOT NULL
GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'store' AS table_name, 'manager_staff_id' AS key_columns, manager_staff_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM store WHERE manager_staff_id IS NOT NULL
GROUP BY manager_staff_id HAVING count(*) > 1
UNION ALL
SELECT 'staff' AS table_name, 'staff_id' AS key_columns, staff_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM staff WHERE staff_id IS NOT NULL
GROUP BY staff_id HAVING count(*) > 1
UNION ALL
SELECT 'address' AS table_name, 'address_id' AS key_columns, address_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM address WHERE address_id IS NOT NULL
GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT 'patron' AS table_name, 'customer_id' AS key_columns, customer_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM patron WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'film' AS table_name, 'film_id' AS key_columns, film_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM film WHERE film_id IS NOT NULL
GROUP BY film_id HAVING count(*) > 1
UNION ALL
SELECT 'film_category' AS table_name, 'film_id,category_id' AS key_columns, film_id::VARCHAR || '|' || category_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM film_category WHERE film_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY film_id, category_id HAVING count(*) > 1
UNION ALL
SELECT 'actor' AS table_name, 'actor_id' AS key_columns, actor_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM actor WHERE actor_id IS NOT NULL
GROUP BY actor_id HAVING count(*) > 1
UNION ALL
SELECT 'film_actor' AS table_name, 'actor_id,film_id' AS key_columns, actor_id::VARCHAR || '|' || film_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM film_actor WHERE actor_id IS NOT NULL AND film_id IS NOT NULL
GROUP BY actor_id, film_id HAVING count(*) > 1
UNION ALL
SELECT 'film_change' AS table_name, 'seq' AS key_columns, seq::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM film_change WHERE seq IS NOT NULL
GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'inventory' AS table_name, 'inventory_id' AS key_columns, inventory_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM inventory WHERE inventory_id IS NOT NULL
GROUP BY inventory_id HAVING count(*) > 1
UNION ALL
SELECT 'rental' AS table_name, 'rental_id' AS key_columns, rental_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM rental WHERE rental_id IS NOT NULL
GROUP BY rental_id HAVING count(*) > 1
UNION ALL
SELECT 'rental' AS table_name, 'rental_date,inventory_id,customer_id' AS key_columns, CASE WHEN epoch_us(rental_date) % 1000000 = 0 THEN strftime(rental_date, '%Y-%m-%d %H:%M:%S') ELSE rtrim(strftime(rental_date, '%Y-%m-%d %H:%M:%S.%f'), '0') END || '|' || inventory_id::VARCHAR || '|' || customer_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM rental WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY rental_date, inventory_id, customer_id HAVING count(*) > 1
UNION ALL
SELECT 'payment' AS table_name, 'payment_id' AS key_columns, payment_id::VARCHAR AS key_value,
       count(*)::BIGINT AS occurrences
FROM payment WHERE payment_id IS NOT NULL
GROUP BY payment_id HAVING count(*) > 1
