SELECT s.staff_id AS ID, s.first_name || ' ' || s.last_name AS name, a.address,
       a.postal_code AS "zip code", a.phone, a.city, a.country, s.store_id AS SID
FROM staff s JOIN address a ON a.address_id = s.address_id
