"""How much of the stock is out on loan: by month, and at most at one moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_key
from .running import running


def stock_utilisation_by_month(inventory: DataFrame, rental: DataFrame,
                               last_day: dt.date) -> DataFrame:
    """Per month and store: days_out (copy and day pairs on loan), copies and utilisation, the share
    of all copy days, for months with any.

    A copy is out from the day it is rented up to the day before its return, or up to ``last_day``
    while the rental is open. The days of a copy's month are the bits of one number, so that
    overlapping rentals and repeated rows are merged map-side and no row is made per day.
    """
    start = F.to_date("rental_date")
    end = F.least(F.coalesce(F.date_sub(F.to_date("return_date"), 1), F.lit(last_day)),
                  F.lit(last_day))
    spans = rental.select("inventory_id", start.alias("start"), end.alias("end")) \
        .filter("start <= end") \
        .select("*", F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"),
                                          F.expr("INTERVAL 1 MONTH"))).alias("month"))
    before = F.dayofmonth(F.greatest("start", "month")) - 1
    n_days = F.dayofmonth(F.least("end", F.last_day("month"))) - before
    ones = F.call_function("shiftleft", F.lit(1).cast("long"), n_days) - 1
    out = spans.select("inventory_id", "month",
                       F.call_function("shiftleft", ones, before).alias("days")) \
        .groupBy("inventory_id", "month").agg(F.bit_count(F.bit_or("days")).alias("days_out"))
    copies = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    possible = F.col("copies") * F.dayofmonth(F.last_day("month"))
    return out.join(inventory.select("inventory_id", "store_id"), "inventory_id") \
        .groupBy("month", "store_id").agg(F.sum("days_out").cast("long").alias("days_out")) \
        .join(copies, "store_id") \
        .select(month_key("month").alias("year_month"), "store_id", "days_out", "copies",
                (F.col("days_out") / possible).alias("utilisation"))


def peak_copies_out(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: copies, peak_out, the most of them out at the same moment, and peak_at,
    when that was first reached (NULL if none ever was out).

    Each rental counts only for the time in which no earlier one held the copy already. What
    remains are moments at which the number of copies out rises or falls; those of one instant are
    added up, so a copy that returns just as another leaves does not overlap with it.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    held = rental.select("inventory_id", "rental_date", F.coalesce("return_date", far).alias("until"),
                         F.to_date("rental_date").alias("_day")).filter("until > rental_date")
    held = running(held, ["inventory_id"], "_day", [F.col("rental_date"), F.col("until")], "until",
                   F.max, "_held", own=False)
    held = held.select("inventory_id", F.greatest("rental_date", "_held").alias("since"), "until") \
        .filter("until > since")
    turns = held.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id") \
        .select("film_id", "store_id", F.inline(F.array(
            F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))))
    # Unknown films and stores are places like others; a struct makes NULL equal to itself.
    turns = turns.groupBy(F.struct("film_id", "store_id").alias("place"), "at") \
        .agg(F.sum("change").alias("change")).withColumn("_day", F.to_date("at"))
    peaks = running(turns, ["place"], "_day", [F.col("at")], "change", F.sum, "out") \
        .groupBy("place").agg(F.max("out").alias("peak_out"), F.min_by(
            "at", F.struct(-F.col("out"), F.col("at"))).alias("peak_at"))
    return inventory.groupBy(F.struct("film_id", "store_id").alias("place")) \
        .agg(F.count(F.lit(1)).alias("copies")).join(peaks, "place", "left") \
        .select("place.*", "copies", F.coalesce("peak_out", F.lit(0)).cast("long").alias("peak_out"),
                "peak_at")


def film_payback(film: DataFrame, inventory: DataFrame, rental: DataFrame,
                 payment: DataFrame) -> DataFrame:
    """Per film with copies: copies, cost (their replacement cost), revenue of their rentals and
    payback_day, the first day at whose end the revenue covered the cost.

    Payments are added up by film and day first, so a film has at most one row per day to order.
    """
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    films = film.select("film_id", "title", "replacement_cost").join(copies, "film_id") \
        .select("film_id", "title", "copies",
                (F.col("copies") * F.col("replacement_cost")).cast("decimal(15,2)").alias("cost"))
    daily = payment.filter(F.col("rental_id").isNotNull()) \
        .join(rental.select("rental_id", "inventory_id"), "rental_id") \
        .join(inventory.select("inventory_id", "film_id"), "inventory_id") \
        .groupBy("film_id", F.to_date("payment_date").alias("day")) \
        .agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("film_id").orderBy("day")
    earned = daily.withColumn("earned", F.sum("amount").over(so_far)) \
        .join(films.select("film_id", "cost"), "film_id") \
        .groupBy("film_id").agg(F.sum("amount").alias("revenue"),
                                F.min(F.when(F.col("earned") >= F.col("cost"), F.col("day")))
                                .alias("payback_day"))
    return films.join(earned, "film_id", "left").select(
        "film_id", "title", "copies", "cost",
        F.coalesce("revenue", F.lit(0)).cast("decimal(15,2)").alias("revenue"), "payback_day")
