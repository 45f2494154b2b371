"""Revenue by month, store, category and actor over the source model.

Each report sums payments on the narrowest key that determines its grouping (month and film,
month and store, film) before spreading the sums over categories or actors. A payment belongs to
exactly one rental, copy and film, so the spread adds each payment once per category or actor
without ever joining payments to the bridge tables row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_key
from .source_views import paid_rentals


def monthly_store_revenue(payment: DataFrame, rental: DataFrame,
                          inventory: DataFrame) -> DataFrame:
    """Per payment month and store of the copy: revenue, payments and distinct rentals paid."""
    return (paid_rentals(payment, rental, inventory)
            .groupBy(month_key("payment_date").alias("year_month"), "store_id")
            .agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("rental_id").alias("rentals")))


def monthly_category_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                             film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Per payment month and category name: revenue and payment count; a payment counts fully
    in every category of its film, and films without categories add nothing."""
    per_film_month = (paid_rentals(payment, rental, inventory)
                      .join(film.select("film_id"), "film_id", "left_semi")
                      .groupBy(month_key("payment_date").alias("year_month"), "film_id")
                      .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    names = film_category.select("film_id", F.col("name").alias("category")).distinct()
    return (per_film_month.join(names, "film_id")
            .groupBy("year_month", "category")
            .agg(F.sum("revenue").cast("decimal(15,2)").alias("revenue"),
                 F.sum("payments").cast("long").alias("payments")))


def actor_revenue(actor: DataFrame, film_actor: DataFrame, film: DataFrame,
                  inventory: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per actor: films in the catalogue, rentals of those films and the revenue of those
    rentals. Actors without films get 0, 0 and NULL."""
    rentals_per_film = (rental.select("rental_id", "inventory_id")
                        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                        .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals")))
    revenue_per_film = (paid_rentals(payment, rental, inventory)
                        .groupBy("film_id").agg(F.sum("amount").alias("revenue")))
    cast = (film_actor.select("actor_id", "film_id").distinct()
            .join(film.select("film_id"), "film_id", "left_semi")
            .join(rentals_per_film, "film_id", "left")
            .join(revenue_per_film, "film_id", "left")
            .groupBy("actor_id")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.sum(F.coalesce(F.col("rentals"), F.lit(0))).alias("rentals"),
                 F.sum("revenue").alias("revenue")))
    return (actor.select("actor_id", "first_name", "last_name")
            .join(cast, "actor_id", "left")
            .select("actor_id", "first_name", "last_name",
                    F.coalesce(F.col("films"), F.lit(0)).cast("long").alias("films"),
                    F.coalesce(F.col("rentals"), F.lit(0)).cast("long").alias("rentals"),
                    F.col("revenue").cast("decimal(15,2)").alias("revenue")))


def store_daily_activity(rental: DataFrame, inventory: DataFrame,
                         payment: DataFrame) -> DataFrame:
    """Per store of the copy and day: rentals started, rentals returned, payments taken for its
    rentals and their amount. Each measure is tagged with its own day (start, return, payment),
    the three are stacked and summed in one grouped aggregate, so rentals are never paired with
    payments row by row."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def on_day(moment: str, rentals: Column, returns: Column) -> Column:
        return F.struct(F.to_date(moment).alias("day"), rentals.alias("rentals"),
                        returns.alias("returns"))

    days = F.array(on_day("rental_date", one, zero), on_day("return_date", zero, one))
    moved = (rental.select("inventory_id", "rental_date", "return_date")
             .join(inventory.select("inventory_id", "store_id"), "inventory_id")
             .select("store_id", F.inline(days))
             .filter((F.col("rentals") == 1) | F.col("day").isNotNull())
             .withColumns({"payments": zero, "amount": F.lit(None).cast("decimal(15,2)")}))
    paid = (paid_rentals(payment, rental, inventory)
            .select("store_id", F.to_date("payment_date").alias("day"), zero.alias("rentals"),
                    zero.alias("returns"), one.alias("payments"),
                    F.col("amount").cast("decimal(15,2)").alias("amount")))
    return (moved.unionByName(paid)
            .groupBy("store_id", "day")
            .agg(F.sum("rentals").alias("rentals"), F.sum("returns").alias("returns"),
                 F.sum("payments").alias("payments"),
                 F.sum("amount").cast("decimal(15,2)").alias("amount")))


def film_category_mix_by_store(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                               film_category: DataFrame) -> DataFrame:
    """Per store of the copy and category name: rentals of films in that category and their share
    of the store's rentals (a film in two categories counts in both; shares can sum above 1).

    Rentals are counted per store and film first, then spread over the film's category names."""
    per_film = (rental.select("inventory_id")
                .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
                .join(film.select("film_id"), "film_id", "left_semi")
                .groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("rentals")))
    totals = per_film.groupBy("store_id").agg(F.sum("rentals").alias("store_rentals"))
    names = film_category.select("film_id", F.col("name").alias("category")).distinct()
    return (per_film.join(names, "film_id")
            .groupBy("store_id", "category").agg(F.sum("rentals").alias("rentals"))
            .join(totals, "store_id")
            .select("store_id", "category", F.col("rentals").cast("long").alias("rentals"),
                    F.round(F.col("rentals").cast("decimal(20,0)")
                            / F.col("store_rentals").cast("decimal(20,0)"), 4)
                    .cast("decimal(7,4)").alias("share")))


def staff_activity(staff: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per staff member: rentals processed, payments taken, their amount and distinct customers
    served. Rentals and payments are aggregated per staff id separately, then joined to the
    (fixed-size) staff table, so the two facts are never paired."""
    rentals = (rental.groupBy("staff_id")
               .agg(F.count(F.lit(1)).alias("rentals"),
                    F.count_distinct("customer_id").alias("customers")))
    payments = (payment.groupBy("staff_id")
                .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    return (staff.select("staff_id", "first_name", "last_name", "store_id")
            .join(rentals, "staff_id", "left")
            .join(payments, "staff_id", "left")
            .select("staff_id", "first_name", "last_name", "store_id",
                    F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    F.col("amount").cast("decimal(15,2)").alias("amount"),
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def patron_cohort_retention(patron: DataFrame, rental: DataFrame) -> DataFrame:
    """Per sign-up month cohort and later rental month: cohort size, patrons of the cohort who
    rented in that month, and their share (4 places). Distinct (customer, month) pairs are formed
    first, then joined to the patron's cohort, so a heavy renter counts once per month."""
    cohort = patron.select("customer_id", month_key("create_date").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (rental.select("customer_id", month_key("rental_date").alias("rental_month"))
              .distinct())
    return (active.join(cohort, "customer_id")
            .filter(F.col("rental_month") >= F.col("cohort_month"))
            .groupBy("cohort_month", "rental_month").agg(F.count(F.lit(1)).alias("active"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "rental_month", F.col("cohort_size").cast("long"),
                    F.col("active").cast("long"),
                    F.round(F.col("active").cast("decimal(20,0)")
                            / F.col("cohort_size").cast("decimal(20,0)"), 4)
                    .cast("decimal(7,4)").alias("share")))
