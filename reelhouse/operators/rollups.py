"""Monthly rollups over the facts, and the per-rental payment summary they share with reports.

Only facts whose day key is a calendar day count (a broadcast semi join against the calendar, whose
size is bounded by its day span). Payments are summed per rental before they meet the rentals, so
nothing fans out; the weight ``max(p, 1)`` carries the effect the row-level join would have on
averages (a rental with p linked payments counts p times).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_of_day_key
from .dimensions import calendar_side


def payments_per_rental(fact_payment: DataFrame) -> DataFrame:
    """Per rental key: linked payment count ``p`` and amount ``revenue``.

    Unlinked payments are filtered out first, so the NULL key never becomes a hot group.
    """
    return (fact_payment.filter(F.col("rental_key").isNotNull())
            .groupBy("rental_key")
            .agg(F.count(F.lit(1)).alias("p"), F.sum("amount").alias("revenue")))


def rentals_with_payments(fact_rental: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Each rental fact with its linked payment count, revenue and averaging weight."""
    return (fact_rental.join(payments_per_rental(fact_payment), "rental_key", "left")
            .withColumn("p", F.coalesce(F.col("p"), F.lit(0)))
            .withColumn("w", F.greatest(F.col("p"), F.lit(1))))


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded half away from zero to ``places``; NULL when count is 0 or NULL.

    Both sides are cast to decimal(20,0)-scale integers of units so the quotient keeps 18 places
    and the final rounding is the only one that matters.
    """
    num = total.cast("decimal(38,8)").cast("decimal(30,8)")
    quotient = num / F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    return F.round(quotient, places)


def in_calendar(df: DataFrame, key: str, dim_date: DataFrame) -> DataFrame:
    """Rows whose ``key`` is a calendar day."""
    days = calendar_side(dim_date.select(F.col("date_id").alias(key)))
    return df.join(days, key, "left_semi")


def agg_rental_by_film_store_month(fact_rental: DataFrame, fact_payment: DataFrame,
                                   dim_date: DataFrame) -> DataFrame:
    """Per rental month, film and store: rentals, revenue of their payments, weighted mean days."""
    rentals = rentals_with_payments(in_calendar(fact_rental, "rental_date_id", dim_date),
                                    fact_payment)
    days = F.coalesce(F.col("days_rented"), F.lit(0)).cast("long")
    return (rentals.groupBy(month_of_day_key("rental_date_id").alias("year_month"),
                            "film_key", "store_key")
            .agg(F.count(F.lit(1)).alias("rental_count"),
                 F.sum("revenue").alias("revenue"),
                 F.sum(days * F.col("w")).alias("_days"), F.sum("w").alias("_w"))
            .select("year_month", "film_key", "store_key", "rental_count",
                    F.col("revenue").cast("decimal(10,2)").alias("revenue"),
                    F.round(exact_mean(F.col("_days"), F.col("_w"), 4), 2)
                    .cast("decimal(10,2)").alias("avg_rental_days")))


def agg_payment_by_customer_month(fact_payment: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per payment month and customer: payments, total and mean amount (6 places, then 2)."""
    payments = in_calendar(fact_payment, "payment_date_id", dim_date)
    return (payments.groupBy(month_of_day_key("payment_date_id").alias("year_month"),
                             "customer_key")
            .agg(F.count(F.lit(1)).alias("total_payments"),
                 F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("_avg"))
            .select("year_month", "customer_key", "total_payments",
                    F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
                    F.round(F.col("_avg"), 2).cast("decimal(10,2)").alias("avg_payment")))
