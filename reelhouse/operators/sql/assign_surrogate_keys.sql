SELECT customer_id, row_number() OVER (ORDER BY customer_id)::BIGINT AS customer_key FROM patron
