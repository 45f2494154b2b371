-- star
SELECT 'rental' AS fact, (rental_date_id // 100)::INTEGER AS year_month,
       count(*)::BIGINT AS row_count, NULL::DECIMAL(25,2) AS amount_total
FROM fact_rental GROUP BY ALL
UNION ALL
SELECT 'payment', (payment_date_id // 100)::INTEGER, count(*)::BIGINT,
       sum(amount)::DECIMAL(25,2)
FROM fact_payment GROUP BY ALL
