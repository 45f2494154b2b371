-- star
SELECT * FROM dim_film
