SELECT 'film' AS table_name, 'title' AS column_name, 'not_null' AS rule,
       count(*) FILTER (WHERE title IS NULL)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'film' AS table_name, 'title' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(title) > 128)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'film_category' AS table_name, 'name' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(name) > 25)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film_category)
UNION ALL
SELECT 'patron' AS table_name, 'first_name' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(first_name) > 45)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM patron)
UNION ALL
SELECT 'patron' AS table_name, 'last_name' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(last_name) > 45)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM patron)
UNION ALL
SELECT 'patron' AS table_name, 'email' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(email) > 50)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM patron)
UNION ALL
SELECT 'actor' AS table_name, 'first_name' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(first_name) > 45)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM actor)
UNION ALL
SELECT 'actor' AS table_name, 'last_name' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(last_name) > 45)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM actor)
UNION ALL
SELECT 'staff' AS table_name, 'username' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(username) > 16)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM staff)
UNION ALL
SELECT 'address' AS table_name, 'address' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(address) > 50)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM address)
UNION ALL
SELECT 'address' AS table_name, 'district' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(district) > 20)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM address)
UNION ALL
SELECT 'address' AS table_name, 'postal_code' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(postal_code) > 10)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM address)
UNION ALL
SELECT 'address' AS table_name, 'phone' AS column_name, 'max_length' AS rule,
       count(*) FILTER (WHERE length(phone) > 20)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM address)
UNION ALL
SELECT 'film' AS table_name, 'rating' AS column_name, 'domain' AS rule,
       count(*) FILTER (WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'film' AS table_name, 'special_features' AS column_name, 'domain' AS rule,
       count(*) FILTER (WHERE len(list_filter(special_features, lambda x: x NOT IN ('Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes'))) > 0)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'film' AS table_name, 'length' AS column_name, 'range' AS rule,
       count(*) FILTER (WHERE length < 0)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'film' AS table_name, 'rental_duration' AS column_name, 'range' AS rule,
       count(*) FILTER (WHERE rental_duration < 0)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'film' AS table_name, 'release_year' AS column_name, 'range' AS rule,
       count(*) FILTER (WHERE release_year < 1901 OR release_year > 2155)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'film' AS table_name, 'rental_rate' AS column_name, 'range' AS rule,
       count(*) FILTER (WHERE rental_rate < 0 OR rental_rate > 99.99)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'film' AS table_name, 'replacement_cost' AS column_name, 'range' AS rule,
       count(*) FILTER (WHERE replacement_cost < 0 OR replacement_cost > 999.99)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM film)
UNION ALL
SELECT 'payment' AS table_name, 'amount' AS column_name, 'range' AS rule,
       count(*) FILTER (WHERE amount < -999.99 OR amount > 999.99)::BIGINT AS violation_rows
FROM (SELECT DISTINCT * FROM payment)
