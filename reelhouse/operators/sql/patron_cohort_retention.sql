WITH cohort AS (
  SELECT customer_id, (year(create_date) * 100 + month(create_date))::INTEGER AS cohort_month
  FROM patron
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
active AS (
  SELECT DISTINCT customer_id,
         (year(rental_date) * 100 + month(rental_date))::INTEGER AS rental_month
  FROM rental
),
counts AS (
  SELECT c.cohort_month, a.rental_month, count(*) AS active
  FROM active a JOIN cohort c ON c.customer_id = a.customer_id
  WHERE a.rental_month >= c.cohort_month
  GROUP BY c.cohort_month, a.rental_month
)
SELECT k.cohort_month, k.rental_month, s.cohort_size::BIGINT AS cohort_size,
       k.active::BIGINT AS active,
       (((2 * k.active * 10000 + s.cohort_size) // (2 * s.cohort_size))::DECIMAL(18,0) * 0.0001)
         ::DECIMAL(7,4) AS share
FROM counts k JOIN sizes s ON s.cohort_month = k.cohort_month
