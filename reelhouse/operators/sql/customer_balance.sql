WITH r AS (SELECT DISTINCT * FROM rental), p AS (SELECT DISTINCT * FROM payment),
charges AS (
  SELECT r.customer_id, sum(f.rental_rate) AS fees,
         sum(CASE WHEN r.return_date IS NULL THEN 0
                  ELSE greatest(datediff('day', r.rental_date::DATE, r.return_date::DATE)
                                - f.rental_duration, 0) END) AS late
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
         JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMP '2024-06-30 00:00:00'
  GROUP BY r.customer_id
),
paid AS (
  SELECT customer_id, sum(amount) AS paid FROM p
  WHERE payment_date <= TIMESTAMP '2024-06-30 00:00:00' GROUP BY customer_id
)
SELECT c.customer_id,
       (coalesce(ch.fees, 0)::DECIMAL(18,2) + coalesce(ch.late, 0)::DECIMAL(18,0)
        - coalesce(pd.paid, 0)::DECIMAL(18,2))::DECIMAL(12,2) AS balance
FROM patron c LEFT JOIN charges ch ON ch.customer_id = c.customer_id
              LEFT JOIN paid pd ON pd.customer_id = c.customer_id
