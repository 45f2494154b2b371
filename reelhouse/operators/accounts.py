"""Patron accounts: every charge and payment with its balance, and what is still owed by age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import calendar_days_between, wall_clock_literal
from .running import running

MONEY = "decimal(12,2)"
# The last day of each age group of unpaid charges; the last group has no end.
AGE_GROUPS = {"due_0_30": 30, "due_31_60": 60, "due_61_90": 90, "due_over_90": None}


def account_entries(patron: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                    payment: DataFrame) -> DataFrame:
    """One row per charge and payment of a known patron: customer_id, kind, entry_id, entry_at and
    amount, which is negative for payments.

    A rental is charged the film's rate, and 1.00 for each day it came back late; an open rental
    only the rate. Rentals whose copy or film is unknown are not charged.
    """
    late = F.greatest(calendar_days_between("rental_date", "return_date")
                      - F.col("rental_duration"), F.lit(0))
    charges = rental.join(inventory.select("inventory_id", "film_id"), "inventory_id") \
        .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id") \
        .select("customer_id", F.lit("charge").alias("kind"), F.col("rental_id").alias("entry_id"),
                F.col("rental_date").alias("entry_at"),
                (F.col("rental_rate") + F.coalesce(late, F.lit(0))).cast(MONEY).alias("amount"))
    payments = payment.select(
        "customer_id", F.lit("payment").alias("kind"), F.col("payment_id").alias("entry_id"),
        F.col("payment_date").alias("entry_at"), (-F.col("amount")).cast(MONEY).alias("amount"))
    return charges.unionByName(payments).join(patron.select("customer_id"), "customer_id",
                                              "left_semi")


def customer_statement(entries: DataFrame) -> DataFrame:
    """``entries`` with ``balance``, the sum of the patron's amounts up to and including each.

    Charges come before payments of the same moment, then the smaller id.
    """
    days = entries.withColumn("_day", F.to_date("entry_at"))
    order = [F.col("entry_at"), F.col("kind"), F.col("entry_id")]
    return running(days, ["customer_id"], "_day", order, "amount", F.sum, "balance") \
        .select(*entries.columns, F.col("balance").cast(MONEY).alias("balance"))


def receivables_ageing(patron: DataFrame, entries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What each patron owes at ``as_of``, by the age in days of the unpaid charges, and ``credit``,
    what was paid beyond them (negative if refunds exceed payments).

    Payments settle the oldest charges first, the last of them maybe in part. A negative charge
    counts as money paid.
    """
    moment = wall_clock_literal(as_of)
    known = entries.filter(F.col("entry_at") <= moment)
    is_charge = (F.col("kind") == "charge") & (F.col("amount") > 0)
    paid = known.groupBy("customer_id").agg(
        F.sum(F.when(~is_charge, -F.col("amount"))).alias("paid"),
        F.sum(F.when(is_charge, F.col("amount"))).alias("charged"))
    charges = running(known.filter(is_charge).withColumn("_day", F.to_date("entry_at")),
                      ["customer_id"], "_day", [F.col("entry_at"), F.col("entry_id")], "amount",
                      F.sum, "_until")
    # What is unpaid of a charge: of all charges up to it, what payments do not reach.
    open_part = F.least(F.col("amount"), F.col("_until") - F.greatest(
        F.coalesce("paid", F.lit(0)), F.lit(0)))
    age, first = F.datediff(F.lit(as_of.date()), F.col("_day")), 0
    due = {}
    for name, last in AGE_GROUPS.items():
        in_group = (age >= first) & (age <= last) if last is not None else age >= first
        due[name], first = F.sum(F.when(in_group, F.col("_open"))), (last or 0) + 1
    unpaid = charges.join(paid, "customer_id").withColumn("_open", open_part).filter("_open > 0") \
        .groupBy("customer_id").agg(*[total.alias(name) for name, total in due.items()])
    total = F.coalesce("paid", F.lit(0))
    settled = F.least(F.greatest(total, F.lit(0)), F.coalesce("charged", F.lit(0)))
    return patron.select("customer_id").join(paid, "customer_id", "left") \
        .join(unpaid, "customer_id", "left").select(
            "customer_id", *[F.coalesce(name, F.lit(0)).cast(MONEY).alias(name) for name in due],
            (total - settled).cast(MONEY).alias("credit"))
