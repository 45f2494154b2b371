-- star
SELECT * FROM fact_payment
