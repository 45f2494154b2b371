"""Dimension builds: calendar, customer, category, film, actor and store.

Every dimension is keyed by its natural id, which needs no numbering pass. Geography is
flattened with left joins so members without an address are kept. The calendar is generated from
three scalars (first rental day, last return day, last payment day) and has at most one row per
day, which is what lets later joins broadcast it safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_key, english_day_name, english_month_name, is_weekend
from ..functions.text import full_name

# A calendar holds at most one row per day of the date type's range (years 1 to 9999), so its size
# is bounded whatever the data volume, and joins may broadcast it without counting it first.
MAX_CALENDAR_DAYS = 3_652_059


def calendar_side(calendar: DataFrame) -> DataFrame:
    """A calendar (or a projection of one) marked for broadcast; see ``MAX_CALENDAR_DAYS``."""
    return F.broadcast(calendar)


def _bounds(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """One row: the calendar's ``start`` (first rental day) and ``end`` (last return day, or
    last payment day when nothing was returned), as a lazy aggregate. Repeated rows cannot move
    a minimum or maximum, so the tables need not be deduplicated first."""
    dates = (rental.select(F.to_date("rental_date").alias("start"),
                           F.to_date("return_date").alias("ret"),
                           F.lit(None).cast("date").alias("paid"))
             .unionByName(payment.select(F.lit(None).cast("date").alias("start"),
                                         F.lit(None).cast("date").alias("ret"),
                                         F.to_date("payment_date").alias("paid"))))
    return dates.agg(F.min("start").alias("start"),
                     F.coalesce(F.max("ret"), F.max("paid")).alias("end"))


def _calendar_columns(d: F.Column) -> list[F.Column]:
    return [
        day_key(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("smallint").alias("date_day"),
        F.month(d).cast("smallint").alias("date_month"),
        F.quarter(d).cast("smallint").alias("date_quarter"),
        F.year(d).cast("int").alias("date_year"),
        english_day_name(d).alias("day_name"),
        english_month_name(d).alias("month_name"),
        is_weekend(d).alias("is_weekend"),
    ]


def dim_date(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Calendar from the first rental day to the last return day (the last payment day when
    nothing was returned). Lazy: the bounds are a one-row aggregate whose day sequence is
    exploded in place, at most ``MAX_CALENDAR_DAYS`` rows; no job runs until it is used."""
    span = F.when(F.col("end") >= F.col("start"),
                  F.sequence(F.col("start"), F.col("end"), F.expr("INTERVAL 1 DAY")))
    days = (_bounds(rental, payment)
            .select(F.explode(F.coalesce(span, F.array().cast("array<date>"))).alias("d")))
    return days.select(*_calendar_columns(F.col("d")))


def dim_customer(patron: DataFrame, address: DataFrame) -> DataFrame:
    """One row per patron with its address flattened in; patrons without an address are kept."""
    addr = address.select("address_id", "address", "city", "postal_code", "country")
    rows = (patron.join(addr, "address_id", "left")
            .select("customer_id", "first_name", "last_name", "email",
                    F.when(F.col("active"), F.lit("active")).otherwise(F.lit("inactive"))
                    .alias("customer_status"),
                    "address", "city", "postal_code", "country", "store_id",
                    F.col("create_date").alias("date_created")))
    keyed = rows.withColumn("customer_key", F.col("customer_id").cast("long"))
    return keyed.select("customer_key", *[c for c in rows.columns])


def dim_category(film_category: DataFrame) -> DataFrame:
    """One row per category id; the smallest name in byte order when an id carries several."""
    rows = film_category.groupBy("category_id").agg(F.min("name").alias("category_name"))
    keyed = rows.withColumn("category_key", F.col("category_id").cast("long"))
    return keyed.select("category_key", "category_id", "category_name")


def film_category_labels(film_category: DataFrame) -> DataFrame:
    """Per film id: its distinct category names in byte order joined with ', '.

    A film's group is bounded by the number of category names, so collecting it is safe.
    """
    return (film_category.filter(F.col("name").isNotNull())
            .groupBy("film_id")
            .agg(F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("category")))


def dim_film(film: DataFrame, film_category: DataFrame) -> DataFrame:
    """One row per film with its attributes and one joined label of its category names."""
    rows = (film.join(film_category_labels(film_category), "film_id", "left")
            .select("film_id", "title", "description", "release_year", "language_id", "rating",
                    "length", "rental_duration", "rental_rate", "replacement_cost", "category"))
    keyed = rows.withColumn("film_key", F.col("film_id").cast("long"))
    return keyed.select("film_key", *rows.columns)


def dim_actor(actor: DataFrame) -> DataFrame:
    """One row per actor, names exactly as given."""
    rows = actor.select("actor_id", "first_name", "last_name")
    keyed = rows.withColumn("actor_key", F.col("actor_id").cast("long"))
    return keyed.select("actor_key", "actor_id", "first_name", "last_name")


def dim_store(store: DataFrame, address: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per store with its address and the manager's name (NULL without a manager row)."""
    addr = address.select("address_id", "address", "city", "country")
    manager = staff.select(F.col("staff_id").alias("manager_staff_id"),
                           full_name("first_name", "last_name").alias("manager_name"))
    rows = (store.join(addr, "address_id", "left")
            .join(manager, "manager_staff_id", "left")
            .select("store_id", "address", "city", "country", "manager_name"))
    keyed = rows.withColumn("store_key", F.col("store_id").cast("long"))
    return keyed.select("store_key", "store_id", "address", "city", "country", "manager_name")
