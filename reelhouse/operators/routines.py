"""Stock, balance and rewards routines answered for every key at once.

A per-key lookup (is this copy in stock, what does this customer owe) becomes one join over all
keys; a single answer is a filter on the result. Open rentals are reduced to distinct copy ids (or
per-copy counts) before they meet the inventory, so nothing fans out.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import calendar_days_between, month_key, wall_clock_literal


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals still out (no return date), each once.

    ``rental`` may hold redelivered copies: they are identical rows, so filtering first and
    removing repeats afterwards is exact, and lets the filter reach the Parquet scan.
    """
    return rental.filter(F.col("return_date").isNull()).dropDuplicates(["rental_id"])


def open_copies(rental: DataFrame) -> DataFrame:
    """Distinct copy ids with at least one open rental."""
    return rental.filter(F.col("return_date").isNull()).select("inventory_id").distinct()


def _claimed_copies(rental: DataFrame) -> DataFrame:
    """Copy ids of open rentals, repeats allowed: enough for semi and anti joins, which only
    test existence."""
    return rental.filter(F.col("return_date").isNull()).select("inventory_id")


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with ``in_stock``: false when it has an open rental; a copy never rented is in."""
    out = open_copies(rental).withColumn("_out", F.lit(True))
    return (inventory.select("inventory_id").join(out, "inventory_id", "left")
            .select("inventory_id", F.col("_out").isNull().alias("in_stock")))


def inventory_held_by_customer(inventory: DataFrame, rental: DataFrame,
                               strict: bool = False) -> DataFrame:
    """Every copy with its open-rental count and the holder when there is exactly one.

    Two open rentals of one copy cannot be answered by a single holder; the holder is NULL there.
    With ``strict=True`` such copies raise instead.
    """
    held = (open_rentals(rental).groupBy("inventory_id")
            .agg(F.count(F.lit(1)).alias("open_rentals"), F.min("customer_id").alias("_holder")))
    out = (inventory.select("inventory_id").join(held, "inventory_id", "left")
           .select("inventory_id",
                   F.when(F.col("open_rentals") == 1, F.col("_holder")).alias("customer_id"),
                   F.coalesce(F.col("open_rentals"), F.lit(0)).cast("long")
                   .alias("open_rentals")))
    if strict:
        clash = out.filter(F.col("open_rentals") > 1).limit(1).collect()
        if clash:
            raise ValueError(f"copy {clash[0]['inventory_id']} has several open rentals")
    return out


def _for(inventory: DataFrame, film_id: int | None, store_id: int | None) -> DataFrame:
    inv = inventory.select("inventory_id", "film_id", "store_id")
    if film_id is not None:
        inv = inv.filter(F.col("film_id") == F.lit(film_id))
    if store_id is not None:
        inv = inv.filter(F.col("store_id") == F.lit(store_id))
    return inv


def film_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int | None = None,
                  store_id: int | None = None) -> DataFrame:
    """Copies (of one film at one store, or all) with no open rental."""
    return _for(inventory, film_id, store_id).join(_claimed_copies(rental), "inventory_id",
                                                   "left_anti")


def film_not_in_stock(inventory: DataFrame, rental: DataFrame, film_id: int | None = None,
                      store_id: int | None = None) -> DataFrame:
    """Copies (of one film at one store, or all) with at least one open rental."""
    return _for(inventory, film_id, store_id).join(_claimed_copies(rental), "inventory_id",
                                                   "left_semi")


def stock_by_film_store(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store in the inventory: copies, copies on the shelf and copies out."""
    out = open_copies(rental).withColumn("_out", F.lit(1))
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(out, "inventory_id", "left")
            .groupBy("film_id", "store_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count(F.when(F.col("_out").isNull(), 1)).alias("in_stock"),
                 F.count("_out").alias("out")))


def overdue_open_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """Open rentals begun by ``as_of`` kept longer than the film's rental duration."""
    cutoff = wall_clock_literal(as_of)
    days_out = calendar_days_between(F.col("rental_date"), cutoff)
    return (open_rentals(rental).filter(F.col("rental_date") <= cutoff)
            .select("rental_id", "customer_id", "inventory_id", "rental_date")
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
            .join(film.select("film_id", "rental_duration"), "film_id")
            .withColumn("_late", days_out - F.col("rental_duration"))
            .filter(F.col("_late") > 0)
            .select("rental_id", "customer_id", "inventory_id", "film_id", "store_id",
                    F.col("_late").cast("int").alias("days_overdue")))


def customer_balance(patron: DataFrame, rental: DataFrame, inventory: DataFrame,
                     film: DataFrame, payment: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per patron: rental fees plus late days on rentals begun by ``as_of``, minus payments made
    by then. An open rental earns no late fee; a late return after ``as_of`` is charged in full;
    replacement cost is never charged. Repeated deliveries of a rental or payment are removed
    after the cut-off filter, which therefore reaches the scan."""
    cutoff = wall_clock_literal(as_of)
    rental = rental.filter(F.col("rental_date") <= cutoff).dropDuplicates(["rental_id"])
    payment = payment.filter(F.col("payment_date") <= cutoff).dropDuplicates(["payment_id"])
    late_days = F.greatest(
        calendar_days_between(F.col("rental_date"), F.col("return_date"))
        - F.col("rental_duration"), F.lit(0))
    charges = (rental.filter(F.col("rental_date") <= cutoff)
               .select("customer_id", "inventory_id", "rental_date", "return_date")
               .join(inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id")
               .groupBy("customer_id")
               .agg(F.sum("rental_rate").alias("fees"),
                    F.sum(F.coalesce(late_days, F.lit(0))).alias("late")))
    paid = (payment.filter(F.col("payment_date") <= cutoff)
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    zero = F.lit(Decimal("0.00"))
    balance = (F.coalesce(F.col("fees"), zero) + F.coalesce(F.col("late"), F.lit(0))
               - F.coalesce(F.col("paid"), zero))
    return (patron.select("customer_id")
            .join(charges, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .select("customer_id", balance.cast("decimal(12,2)").alias("balance")))


def _previous_month(today: dt.date) -> tuple[dt.date, dt.date]:
    first_this = today.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), first_this


def rewards_report(payment: DataFrame, patron: DataFrame, min_purchases: int,
                   min_amount: Decimal | float | str, today: dt.date) -> DataFrame:
    """Full patron rows of customers whose payments in the calendar month before ``today``'s
    number more than ``min_purchases`` and total more than ``min_amount`` (both strict).

    A zero threshold is rejected before any data is read. The number of rows is the reward count.
    Redelivered payments are removed after the month filter, which therefore reaches the scan.
    """
    if min_purchases == 0:
        raise ValueError("min_purchases must not be zero")
    amount = Decimal(str(min_amount))
    if amount == 0:
        raise ValueError("min_amount must not be zero")
    start, end = _previous_month(today)
    # A half-open range on the raw timestamp reaches the Parquet scan as pushed filters.
    window = ((F.col("payment_date") >= wall_clock_literal(start))
              & (F.col("payment_date") < wall_clock_literal(end)))
    winners = (payment.filter(window).dropDuplicates(["payment_id"]).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
               .filter((F.col("n") > F.lit(min_purchases)) & (F.col("total") > F.lit(amount)))
               .select("customer_id"))
    return patron.join(winners, "customer_id", "left_semi")


def rewards_count(payment: DataFrame, patron: DataFrame, min_purchases: int,
                  min_amount: Decimal | float | str, today: dt.date) -> DataFrame:
    """One row with ``rewarded_customers``, how many patrons ``rewards_report`` returns."""
    return (rewards_report(payment, patron.select("customer_id"), min_purchases, min_amount, today)
            .agg(F.count(F.lit(1)).alias("rewarded_customers")))


def rewards_every_month(payment: DataFrame, min_purchases: int,
                        min_amount: Decimal | float | str) -> DataFrame:
    """The rewards rule for every calendar month at once: (month, customer) pairs beating both
    thresholds, customers unknown to the patron table included."""
    if min_purchases == 0:
        raise ValueError("min_purchases must not be zero")
    amount = Decimal(str(min_amount))
    if amount == 0:
        raise ValueError("min_amount must not be zero")
    return (payment.groupBy(month_key("payment_date").alias("year_month"), "customer_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("decimal(15,2)").alias("amount"))
            .filter((F.col("payments") > F.lit(min_purchases))
                    & (F.col("amount") > F.lit(amount))))
