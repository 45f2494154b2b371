-- star
SELECT 'rental' AS fact, rental_id AS id, 'rental_date' AS role, rental_date_id AS date_id
FROM fact_rental WHERE rental_date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL
SELECT 'rental', rental_id, 'return_date', return_date_id
FROM fact_rental
WHERE return_date_id IS NOT NULL AND return_date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL
SELECT 'payment', payment_id, 'payment_date', payment_date_id
FROM fact_payment WHERE payment_date_id NOT IN (SELECT date_id FROM dim_date)
