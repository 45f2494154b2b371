"""Data-quality lists and reconciliations: things never rented, double holds, late arrivals,
facts the calendar drops, and money traced from source to star to rollup."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import wall_clock_micros_utc

HOUR_MICROS = 3_600_000_000
from .dimensions import calendar_side


def films_never_rented(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films with no rental of any copy, with their number of copies (0 when none)."""
    copies = inventory.select("inventory_id", "film_id")
    # Semi and anti joins only test existence, so neither side needs de-duplicating first.
    rented = copies.join(rental.select("inventory_id"), "inventory_id", "left_semi") \
        .select("film_id")
    per_film = copies.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (film.select("film_id", "title")
            .join(rented, "film_id", "left_anti")
            .join(per_film, "film_id", "left")
            .select("film_id", "title",
                    F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies")))


def copies_never_rented(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies whose id appears in no rental."""
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(rental.select("inventory_id"), "inventory_id", "left_anti"))


def customers_without_rentals(patron: DataFrame, rental: DataFrame,
                              payment: DataFrame) -> DataFrame:
    """Patrons who never rented, with their status and number of payments."""
    payments = payment.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"))
    return (patron.select("customer_id", "active")
            .join(rental.select("customer_id"), "customer_id", "left_anti")
            .join(payments, "customer_id", "left")
            .select("customer_id", "active",
                    F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("payments")))


def copies_with_several_open_rentals(rental: DataFrame) -> DataFrame:
    """Copies claimed by two or more open rentals, with the first and last open rental time."""
    return (rental.filter(F.col("return_date").isNull()).dropDuplicates(["rental_id"])
            .groupBy("inventory_id")
            .agg(F.count(F.lit(1)).alias("open_rentals"),
                 F.min("rental_date").alias("first_open"), F.max("rental_date").alias("last_open"))
            .filter(F.col("open_rentals") >= 2))


def late_arriving_rentals(rental: DataFrame, threshold_hours: int = 48) -> DataFrame:
    """Rentals that reached the extract more than ``threshold_hours`` after the latest event
    they record (the return, else the start, read as UTC wall-clock time)."""
    recorded = wall_clock_micros_utc(F.coalesce(F.col("return_date"), F.col("rental_date")))
    lag = F.unix_micros(F.col("last_update")) - recorded
    return (rental.withColumn("_lag", lag)
            .filter(F.col("_lag") > F.lit(threshold_hours * HOUR_MICROS))
            .select("rental_id", "rental_date", "last_update",
                    F.expr(f"_lag div {HOUR_MICROS}").cast("long").alias("lag_hours")))


def off_calendar_facts(fact_rental: DataFrame, fact_payment: DataFrame,
                       dim_date: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL day key has no calendar row, per fact and date role."""
    days = calendar_side(dim_date.select(F.col("date_id").alias("_day")))

    def missing(df: DataFrame, fact: str, id_col: str, role: str, key: str) -> DataFrame:
        return (df.filter(F.col(key).isNotNull())
                .join(days, F.col(key) == F.col("_day"), "left_anti")
                .select(F.lit(fact).alias("fact"), F.col(id_col).alias("id"),
                        F.lit(role).alias("role"), F.col(key).cast("int").alias("date_id")))

    return (missing(fact_rental, "rental", "rental_id", "rental_date", "rental_date_id")
            .unionByName(missing(fact_rental, "rental", "rental_id", "return_date",
                                 "return_date_id"))
            .unionByName(missing(fact_payment, "payment", "payment_id", "payment_date",
                                 "payment_date_id")))


def reconcile_store_revenue(store_perf: DataFrame, sales_by_store_id: DataFrame) -> DataFrame:
    """Per store: revenue in the star, sales in the source report and their difference."""
    zero = F.lit(Decimal("0.00"))
    return (store_perf.select("store_id", F.col("total_revenue").alias("star_revenue"))
            .join(sales_by_store_id.select("store_id",
                                           F.col("total_sales").alias("source_sales")),
                  "store_id", "left")
            .select("store_id", "star_revenue", "source_sales",
                    (F.coalesce(F.col("star_revenue"), zero)
                     - F.coalesce(F.col("source_sales"), zero)).cast("decimal(16,2)")
                    .alias("difference")))


def reconcile_payment_rollup(payment: DataFrame, fact_payment: DataFrame,
                             agg_payment: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row tracing payment amounts from source to star to monthly rollup.

    The four amounts are tagged and summed in one aggregation (no joins between the sums);
    ``rollup_total + off_calendar = star_payments``.
    """
    days = calendar_side(dim_date.select(F.col("date_id").alias("payment_date_id"),
                                             F.lit(True).alias("_on")))
    off = fact_payment.join(days, "payment_date_id", "left").filter(F.col("_on").isNull())
    tagged = (payment.select(F.lit("all_payments").alias("_k"), F.col("amount").alias("_v"))
              .unionByName(fact_payment.select(F.lit("star_payments").alias("_k"),
                                               F.col("amount").alias("_v")))
              .unionByName(agg_payment.select(F.lit("rollup_total").alias("_k"),
                                              F.col("total_amount").alias("_v")))
              .unionByName(off.select(F.lit("off_calendar").alias("_k"),
                                      F.col("amount").alias("_v"))))
    zero = F.lit(Decimal("0.00"))
    names = ["all_payments", "star_payments", "rollup_total", "off_calendar"]
    sums = tagged.agg(*[F.coalesce(F.sum(F.when(F.col("_k") == n, F.col("_v"))), zero)
                        .cast("decimal(25,2)").alias(n) for n in names])
    return sums.select(*names, (F.col("all_payments") - F.col("star_payments"))
                       .cast("decimal(25,2)").alias("dropped"))
