-- star
, four_places AS (
  SELECT *, sign(days_total) * ((2 * abs(days_total) * 10000 + pairs) // (2 * pairs)) AS q4
  FROM agg_rental_by_film_store_month
)
SELECT year_month, film_key, store_key, rental_count, revenue,
       ((sign(q4) * ((abs(q4) + 50) // 100))::DECIMAL(18,0) * 0.01)::DECIMAL(10,2)
         AS avg_rental_days
FROM four_places
