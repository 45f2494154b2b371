WITH days AS (
  SELECT DISTINCT inventory_id, store_id, unnest(generate_series(
    rental_date::DATE::TIMESTAMP,
    least(coalesce(return_date::DATE - 1, DATE '2024-12-31'), DATE '2024-12-31')::TIMESTAMP,
    INTERVAL 1 DAY)) AS day
  FROM rental JOIN inventory USING (inventory_id)
),
months AS (
  SELECT year(day) * 100 + month(day) AS year_month, store_id, count(*) AS days_out,
         max(day(last_day(day))) AS length
  FROM days GROUP BY 1, 2
)
SELECT year_month::INTEGER AS year_month, store_id, days_out, copies,
       days_out / (copies * length) AS utilisation
FROM months JOIN (SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id) USING (store_id)
