-- star
, paid AS (
  SELECT p.payment_date_id // 10000 AS date_year, s.country, f.category, p.rental_key, p.amount
  FROM fact_payment p JOIN fact_rental r USING (rental_key)
  JOIN dim_store s USING (store_key) JOIN dim_film f USING (film_key)
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(date_year) = 0 THEN 'date_year' END,
                                 CASE WHEN grouping(country) = 0 THEN 'country' END,
                                 CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'total') AS level,
       date_year::INTEGER AS date_year, country, category, count(*) AS payments,
       count(DISTINCT rental_key) AS rentals, sum(amount)::DECIMAL(25,2) AS revenue
FROM paid GROUP BY CUBE (date_year, country, category)
