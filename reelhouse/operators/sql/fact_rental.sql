-- star
SELECT * FROM fact_rental
