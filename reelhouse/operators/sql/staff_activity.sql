WITH r AS (SELECT DISTINCT * FROM rental), p AS (SELECT DISTINCT * FROM payment),
rs AS (SELECT staff_id, count(*) AS rentals, count(DISTINCT customer_id) AS customers
       FROM r GROUP BY staff_id),
ps AS (SELECT staff_id, count(*) AS payments, sum(amount) AS amount FROM p GROUP BY staff_id)
SELECT s.staff_id, s.first_name, s.last_name, s.store_id,
       coalesce(rs.rentals, 0)::BIGINT AS rentals, coalesce(ps.payments, 0)::BIGINT AS payments,
       ps.amount::DECIMAL(15,2) AS amount, coalesce(rs.customers, 0)::BIGINT AS customers
FROM staff s LEFT JOIN rs ON rs.staff_id = s.staff_id
             LEFT JOIN ps ON ps.staff_id = s.staff_id
