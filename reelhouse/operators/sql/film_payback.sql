WITH paid AS (
  SELECT i.film_id, p.payment_date::DATE AS day, p.amount
  FROM (SELECT DISTINCT * FROM payment) p JOIN (SELECT DISTINCT * FROM rental) r USING (rental_id)
  JOIN inventory i USING (inventory_id)
),
films AS (
  SELECT film_id, title, count(*) AS copies, count(*) * any_value(replacement_cost) AS cost
  FROM film JOIN inventory USING (film_id) GROUP BY film_id, title
)
SELECT f.film_id, f.title, f.copies, f.cost::DECIMAL(15,2) AS cost,
       coalesce((SELECT sum(amount) FROM paid WHERE film_id = f.film_id), 0)::DECIMAL(15,2) AS revenue,
       b.day AS payback_day
FROM films f LEFT JOIN (
  SELECT film_id, min(day) AS day FROM (
    SELECT film_id, day, sum(amount) OVER (PARTITION BY film_id ORDER BY day) AS earned FROM paid)
  JOIN films USING (film_id) WHERE earned >= cost GROUP BY film_id) b USING (film_id)
