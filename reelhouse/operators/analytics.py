"""Approximate dashboards, repeatable sampling and per-patron behaviour (recency, frequency,
spend).

The approximate aggregates are mergeable sketches (HyperLogLog for distinct counts, Greenwald-
Khanna summaries for quantiles): each task builds a partial sketch and only sketches are shuffled,
so a store or month holding a third of all rentals costs no more than any other. Sampling decides
per rental from a seeded hash of its id, so the sample does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_key

HOUR_MICROS = 3_600_000_000


def rentals_at_stores(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals whose copy is in the inventory, with the copy's film and store."""
    return rental.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")


def approx_distinct_customers_by_store_month(rental: DataFrame, inventory: DataFrame,
                                             bits: int = 14) -> DataFrame:
    """Per rental month and store of the copy: estimated distinct customers.

    Every group is summed up in a HyperLogLog sketch of at most 2**``bits`` registers, which stays
    small and exact while a group has few customers. With 14 bits the relative standard error of
    large groups is below 1 %.
    """
    rows = rentals_at_stores(rental.select("inventory_id", "customer_id", "rental_date"), inventory)
    return rows.groupBy(month_key("rental_date").alias("year_month"), "store_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", bits)).alias("customers"))


def approx_rental_hours_quantiles(rental: DataFrame, inventory: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per store: approximate 50th, 90th and 99th percentile of returned rentals' length in
    hours. Each answer is an observed value whose rank is within ``1/accuracy`` of the count."""
    hours = (F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date"))
             .cast("double") / F.lit(float(HOUR_MICROS)))
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return (rentals_at_stores(rental.filter(F.col("return_date").isNotNull())
                              .select("inventory_id", "rental_date", "return_date"), inventory)
            .groupBy("store_id").agg(q.alias("q"))
            .select("store_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def frequent_films(rental: DataFrame, inventory: DataFrame, share: float = 0.01) -> DataFrame:
    """Films with at least ``share`` of all rentals of known copies, with their rental counts.

    One pass over the rentals: counts per film are combined map-side, so only (task, film)
    partial counts are shuffled; the total is a scalar subquery over that small result. The
    counts are exact, which is within any error an estimate would be allowed.
    """
    per_film = (rentals_at_stores(rental.select("rental_id", "inventory_id"), inventory)
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals")))
    total = per_film.agg(F.sum("rentals")).scalar()
    return per_film.filter(F.col("rentals") >= F.lit(share) * total).select("film_id", "rentals")


def sample_rentals_by_store(rental: DataFrame, inventory: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """About ``fraction`` of each store's rentals: each rental is kept when a seeded hash of its
    id falls below ``fraction``, so the same seed and input always give the same rows."""
    scale = 1 << 30
    pick = F.pmod(F.xxhash64(F.col("rental_id"), F.lit(seed)), F.lit(scale)) \
        < F.lit(int(fraction * scale))
    return (rental.filter(pick)
            .join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .select("rental_id", "rental_date", "inventory_id", "customer_id", "return_date",
                    "staff_id", "last_update", "store_id"))


def customer_rfm(patron: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per patron: first and last rental, rentals, open rentals, spend (0 when none) and last
    payment. Each fact is aggregated per customer before the join, so nothing fans out."""
    rentals = (rental.groupBy("customer_id")
               .agg(F.min("rental_date").alias("first_rental"),
                    F.max("rental_date").alias("last_rental"),
                    F.count(F.lit(1)).alias("rentals"),
                    F.count_if(F.col("return_date").isNull()).alias("open_rentals")))
    payments = (payment.groupBy("customer_id")
                .agg(F.sum("amount").alias("spend"), F.max("payment_date").alias("last_payment")))
    return (patron.select("customer_id")
            .join(rentals, "customer_id", "left")
            .join(payments, "customer_id", "left")
            .select("customer_id", "first_rental", "last_rental",
                    F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
                    F.coalesce("open_rentals", F.lit(0)).cast("long").alias("open_rentals"),
                    F.coalesce("spend", F.lit(0)).cast("decimal(15,2)").alias("spend"),
                    "last_payment"))
