SELECT c.customer_id, c.active,
       (SELECT count(DISTINCT p.payment_id) FROM payment p
        WHERE p.customer_id = c.customer_id)::BIGINT AS payments
FROM patron c
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.customer_id = c.customer_id)
