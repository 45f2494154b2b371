-- star
SELECT * FROM (
  SELECT 'dim_date' AS table_name, count(*)::BIGINT AS row_count FROM dim_date
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
  UNION ALL SELECT 'dim_category', count(*) FROM dim_category
  UNION ALL SELECT 'dim_film', count(*) FROM dim_film
  UNION ALL SELECT 'dim_actor', count(*) FROM dim_actor
  UNION ALL SELECT 'dim_store', count(*) FROM dim_store
  UNION ALL SELECT 'fact_rental', count(*) FROM fact_rental
  UNION ALL SELECT 'fact_payment', count(*) FROM fact_payment
  UNION ALL SELECT 'fact_film_actor', count(*) FROM fact_film_actor
  UNION ALL SELECT 'agg_rental_by_film_store_month', count(*) FROM agg_rental_by_film_store_month
  UNION ALL SELECT 'agg_payment_by_customer_month', count(*) FROM agg_payment_by_customer_month
)
