SELECT c.customer_id AS ID, c.first_name || ' ' || c.last_name AS name, a.address,
       a.postal_code AS "zip code", a.phone, a.city, a.country,
       CASE WHEN c.active THEN 'active' ELSE '' END AS notes, c.store_id AS SID
FROM patron c JOIN address a ON a.address_id = c.address_id
