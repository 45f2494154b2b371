"""The stored routines as SQL functions, for ad hoc SQL over the registered views.

Each function reads the temporary views that :func:`reelhouse.plans.warehouse.register_views`
creates (``rental``, ``inventory``, ``film``, ``payment``, ``patron``). Spark decorrelates the
subqueries, so calling a scalar function over a whole table runs as joins, not per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Function name -> CREATE statement body, in the order they are registered.
ROUTINES = {
    "inventory_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION inventory_in_stock(copy_id BIGINT) RETURNS BOOLEAN
RETURN (SELECT count(*) = 0 FROM rental r
        WHERE r.inventory_id = copy_id AND r.return_date IS NULL)""",
    "inventory_held_by_customer": """
CREATE OR REPLACE TEMPORARY FUNCTION inventory_held_by_customer(copy_id BIGINT) RETURNS BIGINT
RETURN (SELECT CASE WHEN count(*) = 1 THEN min(r.customer_id) END FROM rental r
        WHERE r.inventory_id = copy_id AND r.return_date IS NULL)""",
    "get_customer_balance": """
CREATE OR REPLACE TEMPORARY FUNCTION get_customer_balance(patron_id BIGINT,
                                                          as_of TIMESTAMP_NTZ)
RETURNS DECIMAL(12,2)
RETURN CAST(
  coalesce((SELECT sum(f.rental_rate) FROM rental r
            JOIN inventory i ON i.inventory_id = r.inventory_id
            JOIN film f ON f.film_id = i.film_id
            WHERE r.customer_id = patron_id AND r.rental_date <= as_of), 0)
  + coalesce((SELECT sum(greatest(datediff(to_date(r.return_date), to_date(r.rental_date))
                                  - f.rental_duration, 0))
              FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
              JOIN film f ON f.film_id = i.film_id
              WHERE r.customer_id = patron_id AND r.rental_date <= as_of
                AND r.return_date IS NOT NULL), 0)
  - coalesce((SELECT sum(p.amount) FROM payment p
              WHERE p.customer_id = patron_id AND p.payment_date <= as_of), 0)
  AS DECIMAL(12,2))""",
    "film_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION film_in_stock(wanted_film BIGINT, wanted_store BIGINT)
RETURNS TABLE (inventory_id BIGINT)
RETURN SELECT i.inventory_id FROM inventory i
       LEFT ANTI JOIN (SELECT inventory_id FROM rental WHERE return_date IS NULL) o
         ON o.inventory_id = i.inventory_id
       WHERE i.film_id = wanted_film AND i.store_id = wanted_store""",
    "film_not_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION film_not_in_stock(wanted_film BIGINT, wanted_store BIGINT)
RETURNS TABLE (inventory_id BIGINT)
RETURN SELECT i.inventory_id FROM inventory i
       LEFT SEMI JOIN (SELECT inventory_id FROM rental WHERE return_date IS NULL) o
         ON o.inventory_id = i.inventory_id
       WHERE i.film_id = wanted_film AND i.store_id = wanted_store""",
    "rewards_report": """
CREATE OR REPLACE TEMPORARY FUNCTION rewards_report(min_purchases INT,
                                                    min_amount DECIMAL(10,2), today DATE)
RETURNS TABLE (customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING,
               email STRING, address_id BIGINT, active BOOLEAN, create_date TIMESTAMP_NTZ,
               last_update TIMESTAMP)
RETURN SELECT c.customer_id, c.store_id, c.first_name, c.last_name, c.email, c.address_id,
              c.active, c.create_date, c.last_update
       FROM patron c JOIN payment p ON p.customer_id = c.customer_id
       WHERE p.payment_date >= add_months(trunc(today, 'MM'), -1)
         AND p.payment_date < trunc(today, 'MM')
         AND assert_true(min_purchases <> 0 AND min_amount <> 0,
                         'the reward thresholds must not be zero') IS NULL
       GROUP BY c.customer_id, c.store_id, c.first_name, c.last_name, c.email, c.address_id,
                c.active, c.create_date, c.last_update
       HAVING count(*) > min_purchases AND sum(p.amount) > min_amount""",
}


def register_routines(spark: SparkSession) -> list[str]:
    """Create the routine functions; returns their names."""
    for statement in ROUTINES.values():
        spark.sql(statement)
    return list(ROUTINES)
