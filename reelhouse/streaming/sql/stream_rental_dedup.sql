SELECT DISTINCT * FROM rental
