"""Reports over the star: rental and payment listings, film, customer and store performance.

The row-level definitions pair every rental with every linked payment (and, for customer value,
every payment with every rental of the same customer). These reports aggregate each fact first on
its join key and combine the aggregates, which yields the same numbers without materialising the
fan-out: film and store averages use the ``max(p, 1)`` weight, and customer value multiplies the
payment sum by ``max(rentals, 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import full_name
from .dimensions import calendar_side
from .rollups import exact_mean, payments_per_rental, rentals_with_payments


def _calendar(dim_date: DataFrame, key: str, date_name: str) -> DataFrame:
    return calendar_side(dim_date.select(F.col("date_id").alias(key),
                                             F.col("full_date").alias(date_name)))


def rental_summary(fact_rental: DataFrame, dim_customer: DataFrame, dim_film: DataFrame,
                   dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One readable row per rental fact on a calendar day; city and country are the store's."""
    return (fact_rental.join(_calendar(dim_date, "rental_date_id", "rental_date"),
                             "rental_date_id")
            .join(dim_customer.select("customer_key",
                                      F.col("first_name").alias("customer_first_name"),
                                      F.col("last_name").alias("customer_last_name")),
                  "customer_key")
            .join(dim_film.select("film_key", F.col("title").alias("film_title"), "category"),
                  "film_key")
            .join(dim_store.select("store_key", "city", "country"), "store_key")
            .select("rental_id", "customer_first_name", "customer_last_name", "film_title",
                    "category", "city", "country", "rental_date", "days_rented", "rental_rate"))


def payment_summary(fact_payment: DataFrame, dim_customer: DataFrame,
                    dim_date: DataFrame) -> DataFrame:
    """One readable row per payment fact on a calendar day; city and country are the customer's."""
    return (fact_payment.join(_calendar(dim_date, "payment_date_id", "payment_date"),
                              "payment_date_id")
            .join(dim_customer.select("customer_key",
                                      F.col("first_name").alias("customer_first_name"),
                                      F.col("last_name").alias("customer_last_name"),
                                      "city", "country"),
                  "customer_key")
            .select("payment_id", "customer_first_name", "customer_last_name", "city", "country",
                    "payment_date", "amount",
                    F.when(F.col("rental_key").isNotNull(), F.lit("Rental"))
                    .otherwise(F.lit("Other")).alias("payment_type")))


def film_performance_by_id(dim_film: DataFrame, fact_rental: DataFrame, fact_payment: DataFrame,
                           dim_store: DataFrame) -> DataFrame:
    """:func:`film_performance` with ``film_id`` and ``store_id`` kept for ordering."""
    rentals = rentals_with_payments(fact_rental, fact_payment)
    w = F.col("w")
    returned = F.col("days_rented").isNotNull()
    per_film_store = (rentals.groupBy("film_key", "store_key")
                      .agg(F.count(F.lit(1)).alias("rental_count"),
                           F.sum("revenue").alias("total_revenue"),
                           F.sum(F.col("rental_rate") * w).alias("_rate"),
                           F.sum(F.when(F.col("rental_rate").isNotNull(), w)).alias("_rate_w"),
                           F.sum(F.when(returned, F.col("days_rented").cast("long") * w))
                           .alias("_days"),
                           F.sum(F.when(returned, w)).alias("_days_w")))
    stores = dim_store.select("store_key", "store_id", "city", "country")
    return (dim_film.select("film_key", "film_id", "title", "category")
            .join(per_film_store, "film_key", "left")
            .join(stores, "store_key", "left")
            .select("film_id", "store_id", "title", "category", "city", "country",
                    F.coalesce(F.col("rental_count"), F.lit(0)).cast("long")
                    .alias("rental_count"),
                    F.col("total_revenue").cast("decimal(15,2)").alias("total_revenue"),
                    exact_mean(F.col("_rate"), F.col("_rate_w"), 6).cast("decimal(8,6)")
                    .alias("avg_rental_rate"),
                    exact_mean(F.col("_days"), F.col("_days_w"), 4).cast("decimal(14,4)")
                    .alias("avg_rental_days")))


FILM_PERFORMANCE_COLUMNS = ["title", "category", "city", "country", "rental_count",
                            "total_revenue", "avg_rental_rate", "avg_rental_days"]


def film_performance(dim_film: DataFrame, fact_rental: DataFrame, fact_payment: DataFrame,
                     dim_store: DataFrame) -> DataFrame:
    """Per film and store: rentals, revenue, payment-weighted mean rate and days.

    A film without rentals appears once, with no store and a count of 0.
    """
    return film_performance_by_id(dim_film, fact_rental, fact_payment, dim_store).select(
        *FILM_PERFORMANCE_COLUMNS)


def customer_lifetime_value_by_id(dim_customer: DataFrame, fact_rental: DataFrame,
                                  fact_payment: DataFrame, dim_date: DataFrame,
                                  corrected: bool = False) -> DataFrame:
    """Per customer, idle ones included: rentals, lifetime value, last calendar payment day and
    mean payment.

    With ``corrected=False`` lifetime value is ``max(rentals, 1) × sum(amount)``, which is what
    pairing every payment with every rental of the customer gives; ``corrected=True`` returns the
    plain sum.
    """
    rentals = fact_rental.groupBy("customer_key").agg(F.count(F.lit(1)).alias("rental_count"))
    days = _calendar(dim_date, "payment_date_id", "payment_day")
    payments = (fact_payment.join(days, "payment_date_id", "left")
                .groupBy("customer_key")
                .agg(F.sum("amount").alias("paid"),
                     F.max("payment_day").alias("last_payment_date"),
                     F.avg("amount").alias("avg_payment")))
    count = F.coalesce(F.col("rental_count"), F.lit(0)).cast("long")
    if corrected:
        value = F.col("paid").cast("decimal(15,2)")
    else:
        value = (F.greatest(count, F.lit(1)).cast("decimal(20,0)") * F.col("paid")) \
            .cast("decimal(38,2)")
    return (dim_customer.select("customer_key", "customer_id", "first_name", "last_name",
                                "city", "country")
            .join(rentals, "customer_key", "left")
            .join(payments, "customer_key", "left")
            .select("customer_id",
                    full_name("first_name", "last_name").alias("customer_name"),
                    "city", "country", count.alias("rental_count"),
                    value.alias("lifetime_value"), "last_payment_date",
                    F.col("avg_payment").cast("decimal(9,6)").alias("avg_payment")))


def customer_lifetime_value(dim_customer: DataFrame, fact_rental: DataFrame,
                            fact_payment: DataFrame, dim_date: DataFrame,
                            corrected: bool = False) -> DataFrame:
    return customer_lifetime_value_by_id(dim_customer, fact_rental, fact_payment, dim_date,
                                         corrected)


def store_performance(dim_store: DataFrame, fact_rental: DataFrame,
                      fact_payment: DataFrame) -> DataFrame:
    """Per store, idle ones included: rentals, revenue of their payments, distinct customers and
    mean linked payment. Payments without a rental never count."""
    per_rental = payments_per_rental(fact_payment)
    per_store = (fact_rental.select("rental_key", "store_key", "customer_key")
                 .join(per_rental, "rental_key", "left")
                 .groupBy("store_key")
                 .agg(F.count(F.lit(1)).alias("total_rentals"),
                      F.sum("revenue").alias("total_revenue"),
                      F.count_distinct("customer_key").alias("unique_customers"),
                      F.sum("p").alias("_payments")))
    return (dim_store.join(per_store, "store_key", "left")
            .select("store_id", "city", "country", "manager_name",
                    F.coalesce(F.col("total_rentals"), F.lit(0)).cast("long")
                    .alias("total_rentals"),
                    F.col("total_revenue").cast("decimal(15,2)").alias("total_revenue"),
                    F.coalesce(F.col("unique_customers"), F.lit(0)).cast("long")
                    .alias("unique_customers"),
                    exact_mean(F.col("total_revenue"), F.col("_payments"), 6)
                    .cast("decimal(9,6)").alias("avg_transaction_value")))


CUBE_DIMENSIONS = ("date_year", "country", "category")


def revenue_cube(fact_payment: DataFrame, fact_rental: DataFrame, dim_store: DataFrame,
                 dim_film: DataFrame) -> DataFrame:
    """Payments for rentals, the rentals they paid and their revenue by payment year, store country
    and film category, with all subtotals and the total.

    ``level`` names the dimensions that a row keeps, or is ``total``; the others are NULL. Only a
    rental paid in several years could count twice: it is flagged in the first, and levels without
    the year count the flags. So the facts are grouped once, and the cube is made of the result.
    """
    linked = fact_payment.filter(F.col("rental_key").isNotNull()) \
        .select("rental_key", F.floor(F.col("payment_date_id") / 10000).cast("int")
                .alias("date_year"), "amount") \
        .repartition("rental_key").groupBy("rental_key", "date_year") \
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    first = F.min("date_year").over(Window.partitionBy("rental_key"))
    cells = linked.withColumn("is_first", (F.col("date_year") == first).cast("int")) \
        .join(fact_rental.select("rental_key", "store_key", "film_key"), "rental_key") \
        .join(dim_store.select("store_key", "country"), "store_key") \
        .join(dim_film.select("film_key", "category"), "film_key") \
        .groupBy(*CUBE_DIMENSIONS).agg(
            F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"),
            F.count(F.lit(1)).alias("paid_in_year"), F.sum("is_first").alias("paid"))
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in CUBE_DIMENSIONS])
    rentals = F.when(F.grouping("date_year") == 0, F.sum("paid_in_year")).otherwise(F.sum("paid"))
    return cells.cube(*CUBE_DIMENSIONS).agg(
        level.alias("level"), F.sum("payments").alias("payments"), rentals.alias("rentals"),
        F.sum("revenue").cast("decimal(25,2)").alias("revenue")) \
        .select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"),
                *CUBE_DIMENSIONS, "payments", "rentals", "revenue")


def top_customers(clv_by_id: DataFrame, k: int = 5) -> DataFrame:
    """The k highest lifetime values, NULL lowest, ties to the smaller customer id."""
    return (clv_by_id.orderBy(F.col("lifetime_value").desc_nulls_last(),
                              F.col("customer_id").asc())
            .limit(k)
            .select("customer_name", "rental_count", "lifetime_value", "avg_payment"))


def top_films(film_perf_by_id: DataFrame, k: int = 5) -> DataFrame:
    """The k film-and-store rows with the highest revenue; titles may repeat."""
    return (film_perf_by_id.orderBy(F.col("total_revenue").desc_nulls_last(),
                                    F.col("film_id").asc(), F.col("store_id").asc_nulls_last())
            .limit(k)
            .select("title", "category", "rental_count", "total_revenue", "avg_rental_days"))


# Labels of the post-load row-count report, one per star table.
ROW_COUNT_LABELS = {
    "dim_actor": "Actor Dimension",
    "dim_category": "Category Dimension",
    "dim_customer": "Customer Dimension",
    "dim_date": "Date Dimension",
    "dim_film": "Film Dimension",
    "fact_film_actor": "Film-Actor Facts",
    "agg_payment_by_customer_month": "Payment Aggregation",
    "fact_payment": "Payment Facts",
    "agg_rental_by_film_store_month": "Rental Aggregation",
    "fact_rental": "Rental Facts",
    "dim_store": "Store Dimension",
}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``Table_Name, Row_Count`` for the eleven star tables, sorted by label.

    All counts are branches of one query, so they run as one job.
    """
    parts = [tables[name].agg(F.count(F.lit(1)).alias("Row_Count"))
             .select(F.lit(label).alias("Table_Name"), "Row_Count")
             for name, label in ROW_COUNT_LABELS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("Table_Name")
