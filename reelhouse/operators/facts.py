"""Fact builds: rentals, payments and the film-actor bridge.

Fact rows carry their own unique id as their key (``rental_key = rental_id``,
``payment_key = payment_id``): the id is already unique after redeliveries are dropped, and reusing
it spares a global numbering pass over the largest tables. Dimension keys come from the
dimensions. Join strategy is left to Catalyst and AQE: the store dimension is fixed-size and the
copy lookup is joined before the rentals so the wide fact is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import calendar_days_between, day_key


def copy_lookup(inventory: DataFrame, dim_film: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per copy: its film and store keys and the film's current rate; unknown films or stores drop."""
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(dim_film.select("film_id", "film_key", "rental_rate"), "film_id")
            .join(dim_store.select("store_id", "store_key"), "store_id")
            .select("inventory_id", "film_key", "store_key", "rental_rate"))


def fact_rental(rental: DataFrame, inventory: DataFrame, dim_customer: DataFrame,
                dim_film: DataFrame, dim_store: DataFrame) -> DataFrame:
    """One row per rental whose copy, film, customer and store are all known."""
    copies = copy_lookup(inventory, dim_film, dim_store)
    customers = dim_customer.select("customer_id", "customer_key")
    return (rental.select("rental_id", "rental_date", "return_date", "inventory_id",
                          "customer_id")
            .join(copies, "inventory_id")
            .join(customers, "customer_id")
            .select(F.col("rental_id").alias("rental_key"), "rental_id",
                    day_key("rental_date").alias("rental_date_id"),
                    day_key("return_date").alias("return_date_id"),
                    "customer_key", "film_key", "store_key",
                    calendar_days_between("rental_date", "return_date").cast("int")
                    .alias("days_rented"),
                    "rental_rate"))


def fact_payment(payment: DataFrame, dim_customer: DataFrame, fact_rental: DataFrame) -> DataFrame:
    """One row per payment by a known customer; ``rental_key`` is NULL unless its rental is a fact."""
    has = F.col("rental_id").isNotNull()
    return fact_payment_of_parts(payment.filter(has), payment.filter(~has), dim_customer,
                                 fact_rental)


def fact_payment_of_parts(linked: DataFrame, unlinked: DataFrame, dim_customer: DataFrame,
                          fact_rental: DataFrame) -> DataFrame:
    """:func:`fact_payment` from the payments that name a rental and those that do not.

    Payments without a rental bypass the rental lookup instead of piling up on one NULL-key
    shuffle partition. The lookup comes first, as the payments may lie together by rental already.
    """
    customers = dim_customer.select("customer_id", "customer_key")
    given = ["payment_id", "customer_id", "rental_id", "amount", "payment_date"]
    rentals = fact_rental.select("rental_id", "rental_key")
    linked = (linked.select(*given).join(rentals, "rental_id", "left")
              .join(customers, "customer_id"))
    unlinked = (unlinked.select(*given).join(customers, "customer_id")
                .withColumn("rental_key", F.lit(None).cast("long")))
    cols = [F.col("payment_id").alias("payment_key"), "payment_id",
            day_key("payment_date").alias("payment_date_id"), "customer_key", "rental_key",
            "amount"]
    return linked.select(*cols).unionByName(unlinked.select(*cols))


def fact_film_actor(film_actor: DataFrame, dim_film: DataFrame, dim_actor: DataFrame) -> DataFrame:
    """Distinct (film_key, actor_key) pairs for cast links whose film and actor are both known."""
    return (film_actor.select("film_id", "actor_id").distinct()
            .join(dim_film.select("film_id", "film_key"), "film_id")
            .join(dim_actor.select("actor_id", "actor_key"), "actor_id")
            .select("film_key", "actor_key"))
