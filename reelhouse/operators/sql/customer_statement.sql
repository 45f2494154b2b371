WITH entries AS (
  SELECT r.customer_id, 'charge' AS kind, r.rental_id AS entry_id, r.rental_date AS entry_at,
         f.rental_rate + greatest(coalesce(datediff('day', r.rental_date::DATE, r.return_date::DATE)
                                           - f.rental_duration, 0), 0) AS amount
  FROM (SELECT DISTINCT * FROM rental) r JOIN inventory USING (inventory_id) JOIN film f USING (film_id)
  UNION ALL
  SELECT customer_id, 'payment', payment_id, payment_date, -amount
  FROM (SELECT DISTINCT * FROM payment)
)
SELECT customer_id, kind, entry_id, entry_at, amount::DECIMAL(12,2) AS amount,
       (sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_at, kind, entry_id))::DECIMAL(12,2)
         AS balance
FROM entries SEMI JOIN patron USING (customer_id)
