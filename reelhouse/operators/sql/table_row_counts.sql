-- star
SELECT * FROM (
  SELECT 'Actor Dimension' AS Table_Name, count(*)::BIGINT AS Row_Count FROM dim_actor
  UNION ALL SELECT 'Category Dimension', count(*) FROM dim_category
  UNION ALL SELECT 'Customer Dimension', count(*) FROM dim_customer
  UNION ALL SELECT 'Date Dimension', count(*) FROM dim_date
  UNION ALL SELECT 'Film Dimension', count(*) FROM dim_film
  UNION ALL SELECT 'Film-Actor Facts', count(*) FROM fact_film_actor
  UNION ALL SELECT 'Payment Aggregation', count(*) FROM agg_payment_by_customer_month
  UNION ALL SELECT 'Payment Facts', count(*) FROM fact_payment
  UNION ALL SELECT 'Rental Aggregation', count(*) FROM agg_rental_by_film_store_month
  UNION ALL SELECT 'Rental Facts', count(*) FROM fact_rental
  UNION ALL SELECT 'Store Dimension', count(*) FROM dim_store
) ORDER BY Table_Name
