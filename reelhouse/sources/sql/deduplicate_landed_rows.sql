SELECT 'rental' AS table_name, rental_id AS key_value, count(*)::BIGINT AS copies
FROM rental GROUP BY rental_id HAVING count(*) > 1
UNION ALL
SELECT 'payment', payment_id, count(*)::BIGINT FROM payment GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'film_change', seq, count(*)::BIGINT FROM film_change GROUP BY seq HAVING count(*) > 1
