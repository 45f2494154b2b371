-- The star tables in plain SQL over the landed tables: redeliveries removed, dimensions and
-- facts keyed by their own ids. Other statements in this folder that start
-- with the line "-- star" are appended to this one.
WITH
r AS (SELECT DISTINCT * FROM rental),
p AS (SELECT DISTINCT * FROM payment),
bounds AS (
  SELECT (SELECT min(rental_date)::DATE FROM r) AS s,
         coalesce((SELECT max(return_date)::DATE FROM r),
                  (SELECT max(payment_date)::DATE FROM p)) AS e
),
days AS (
  SELECT unnest(generate_series(s::TIMESTAMP, e::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d
  FROM bounds WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
),
dim_date AS (
  SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_id, d AS full_date,
         day(d)::SMALLINT AS date_day, month(d)::SMALLINT AS date_month,
         quarter(d)::SMALLINT AS date_quarter, year(d)::INTEGER AS date_year,
         dayname(d) AS day_name, monthname(d) AS month_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM days
),
dim_customer AS (
  SELECT c.customer_id AS customer_key, c.customer_id,
         c.first_name, c.last_name, c.email,
         CASE WHEN c.active THEN 'active' ELSE 'inactive' END AS customer_status,
         a.address, a.city, a.postal_code, a.country, c.store_id, c.create_date AS date_created
  FROM patron c LEFT JOIN address a ON a.address_id = c.address_id
),
dim_category AS (
  SELECT category_id AS category_key, category_id,
         category_name
  FROM (SELECT category_id, min(name) AS category_name FROM film_category GROUP BY category_id)
),
film_labels AS (
  SELECT film_id, string_agg(DISTINCT name, ', ' ORDER BY name) AS category
  FROM film_category WHERE name IS NOT NULL GROUP BY film_id
),
dim_film AS (
  SELECT f.film_id AS film_key, f.film_id, f.title,
         f.description, f.release_year, f.language_id, f.rating, f.length, f.rental_duration,
         f.rental_rate, f.replacement_cost, l.category
  FROM film f LEFT JOIN film_labels l ON l.film_id = f.film_id
),
dim_actor AS (
  SELECT actor_id AS actor_key, actor_id, first_name,
         last_name
  FROM actor
),
dim_store AS (
  SELECT s.store_id AS store_key, s.store_id, a.address,
         a.city, a.country, m.first_name || ' ' || m.last_name AS manager_name
  FROM store s LEFT JOIN address a ON a.address_id = s.address_id
               LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
),
fact_rental AS (
  SELECT r.rental_id AS rental_key, r.rental_id,
         (year(r.rental_date) * 10000 + month(r.rental_date) * 100 + day(r.rental_date))::INTEGER
           AS rental_date_id,
         (year(r.return_date) * 10000 + month(r.return_date) * 100 + day(r.return_date))::INTEGER
           AS return_date_id,
         dc.customer_key, df.film_key, ds.store_key,
         datediff('day', r.rental_date::DATE, r.return_date::DATE)::INTEGER AS days_rented,
         df.rental_rate
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
         JOIN dim_film df ON df.film_id = i.film_id
         JOIN dim_customer dc ON dc.customer_id = r.customer_id
         JOIN dim_store ds ON ds.store_id = i.store_id
),
fact_payment AS (
  SELECT p.payment_id AS payment_key, p.payment_id,
         (year(p.payment_date) * 10000 + month(p.payment_date) * 100
           + day(p.payment_date))::INTEGER AS payment_date_id,
         dc.customer_key, fr.rental_key, p.amount
  FROM p JOIN dim_customer dc ON dc.customer_id = p.customer_id
         LEFT JOIN fact_rental fr ON fr.rental_id = p.rental_id
),
fact_film_actor AS (
  SELECT DISTINCT df.film_key, da.actor_key
  FROM film_actor fa JOIN dim_film df ON df.film_id = fa.film_id
                     JOIN dim_actor da ON da.actor_id = fa.actor_id
),
agg_rental_by_film_store_month AS (
  SELECT (fr.rental_date_id // 100)::INTEGER AS year_month, fr.film_key, fr.store_key,
         count(DISTINCT fr.rental_id)::BIGINT AS rental_count,
         sum(fp.amount)::DECIMAL(10,2) AS revenue,
         sum(coalesce(fr.days_rented, 0))::HUGEINT AS days_total,
         count(*)::HUGEINT AS pairs
  FROM fact_rental fr JOIN dim_date dd ON dd.date_id = fr.rental_date_id
       LEFT JOIN fact_payment fp ON fp.rental_key = fr.rental_key
  GROUP BY ALL
),
agg_payment_by_customer_month AS (
  SELECT (fp.payment_date_id // 100)::INTEGER AS year_month, fp.customer_key,
         count(DISTINCT fp.payment_id)::BIGINT AS total_payments,
         sum(fp.amount)::DECIMAL(10,2) AS total_amount,
         sum(fp.amount * 100)::HUGEINT AS cents, count(*)::HUGEINT AS n
  FROM fact_payment fp JOIN dim_date dd ON dd.date_id = fp.payment_date_id
  GROUP BY ALL
)
