WITH r AS (SELECT DISTINCT * FROM rental),
lagged AS (
  SELECT *, epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date)) AS lag
  FROM r
)
SELECT rental_id, rental_date, last_update, (lag // 3600000000)::BIGINT AS lag_hours
FROM lagged WHERE lag > 48 * 3600000000::BIGINT
