WITH entries AS (
  SELECT r.customer_id, r.rental_id AS id, r.rental_date AS moment,
         f.rental_rate + greatest(coalesce(datediff('day', r.rental_date::DATE, r.return_date::DATE)
                                           - f.rental_duration, 0), 0) AS charge, 0 AS paid
  FROM (SELECT DISTINCT * FROM rental) r JOIN inventory USING (inventory_id) JOIN film f USING (film_id)
  WHERE r.rental_date <= TIMESTAMP '2024-12-31 00:00:00'
  UNION ALL
  SELECT customer_id, payment_id, payment_date, 0, amount FROM (SELECT DISTINCT * FROM payment)
  WHERE payment_date <= TIMESTAMP '2024-12-31 00:00:00'
),
paid AS (SELECT customer_id, sum(paid) AS paid FROM entries GROUP BY customer_id),
charges AS (
  SELECT customer_id, charge, datediff('day', moment::DATE, DATE '2024-12-31') AS age, paid.paid,
         sum(charge) OVER (PARTITION BY customer_id ORDER BY moment, id) - charge AS earlier
  FROM entries JOIN paid USING (customer_id) WHERE charge > 0
),
due AS (
  SELECT customer_id, age, charge - settled AS open, settled FROM (
    SELECT *, least(charge, greatest(paid - earlier, 0)) AS settled FROM charges)
),
totals AS (
  SELECT customer_id, sum(open) FILTER (age <= 30) AS a, sum(open) FILTER (age BETWEEN 31 AND 60) AS b,
         sum(open) FILTER (age BETWEEN 61 AND 90) AS c, sum(open) FILTER (age > 90) AS d,
         sum(settled) AS settled
  FROM due GROUP BY customer_id
)
SELECT customer_id, coalesce(a, 0)::DECIMAL(12,2) AS due_0_30, coalesce(b, 0)::DECIMAL(12,2) AS due_31_60,
       coalesce(c, 0)::DECIMAL(12,2) AS due_61_90, coalesce(d, 0)::DECIMAL(12,2) AS due_over_90,
       (coalesce(paid, 0) - coalesce(settled, 0))::DECIMAL(12,2) AS credit
FROM patron LEFT JOIN paid USING (customer_id) LEFT JOIN totals USING (customer_id)
