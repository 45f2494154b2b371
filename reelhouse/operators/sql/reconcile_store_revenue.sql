-- star
, star_revenue AS (
  SELECT s.store_id, sum(fp.amount) AS star_revenue
  FROM dim_store s LEFT JOIN fact_rental fr ON fr.store_key = s.store_key
                   LEFT JOIN fact_payment fp ON fp.rental_key = fr.rental_key
  GROUP BY s.store_id
),
source_sales AS (
  SELECT s.store_id, sum(p.amount) AS source_sales
  FROM p JOIN r ON r.rental_id = p.rental_id
         JOIN inventory i ON i.inventory_id = r.inventory_id
         JOIN store s ON s.store_id = i.store_id
         JOIN address a ON a.address_id = s.address_id
         JOIN staff m ON m.staff_id = s.manager_staff_id
  GROUP BY s.store_id
)
SELECT st.store_id, sr.star_revenue::DECIMAL(15,2) AS star_revenue,
       ss.source_sales::DECIMAL(15,2) AS source_sales,
       (coalesce(sr.star_revenue, 0) - coalesce(ss.source_sales, 0))::DECIMAL(16,2) AS difference
FROM store st LEFT JOIN star_revenue sr ON sr.store_id = st.store_id
              LEFT JOIN source_sales ss ON ss.store_id = st.store_id
