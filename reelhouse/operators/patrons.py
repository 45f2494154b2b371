"""Patrons who registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import connected_components


def duplicate_patrons(patron: DataFrame) -> DataFrame:
    """customer_id and kept_id of each patron who is the same person as one with a smaller id.

    Two patrons are the same if they share an address and either both names or the email, ignoring
    case and spaces around them; chains count. A missing name or email matches nothing. Each group
    of equal values links its members with its smallest id only, so a value that very many patrons
    share gives no pairs.
    """
    def plain(name: str) -> Column:
        return F.nullif(F.lower(F.trim(F.col(name))), F.lit(""))

    links = []
    for values in (["first_name", "last_name"], ["email"]):
        rows = patron.select("customer_id", "address_id", *[plain(v).alias(v) for v in values]) \
            .dropna(subset=["address_id", *values])
        first = rows.groupBy("address_id", *values).agg(F.min("customer_id").alias("dst"))
        links.append(rows.join(first, ["address_id", *values])
                     .select(F.col("customer_id").alias("src"), "dst"))
    return connected_components(links[0].unionByName(links[1])).filter("node != component") \
        .select(F.col("node").alias("customer_id"), F.col("component").alias("kept_id"))


def merge_report(merged: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """``merged`` with how many rentals and payments each patron merged away had."""
    out = merged
    for name, df in (("rentals", rental), ("payments", payment)):
        counts = df.join(merged, "customer_id", "left_semi").groupBy("customer_id") \
            .agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "customer_id", "left")
    return out.select("customer_id", "kept_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                  for c in ("rentals", "payments")])
