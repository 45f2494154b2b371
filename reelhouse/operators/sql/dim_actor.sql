-- star
SELECT * FROM dim_actor
