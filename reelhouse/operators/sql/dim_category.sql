-- star
SELECT * FROM dim_category
