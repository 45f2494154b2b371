-- star
SELECT * FROM fact_film_actor
