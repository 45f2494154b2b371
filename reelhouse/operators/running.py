"""Running values per key that do not put all rows of a hot key into one task.

A running sum or maximum over all rows of a key needs them in order, in one place. Here each key is
cut into buckets (days, mostly): the buckets are combined first, map-side, then the buckets before
each one, which are few, and at last the rows within a bucket. No task holds more than one bucket of
a key, however many rows the key has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, keys: list[str], bucket: str, order: list[Column], value: str,
            combine: Callable[[Column], Column], name: str, own: bool = True) -> DataFrame:
    """``rows`` with ``name``: ``value`` combined over all rows of the key up to each one.

    ``combine`` is ``F.sum`` or ``F.max``; NULL values count for nothing. ``bucket`` rises with
    ``order``; neither it nor the keys may be NULL. Without ``own`` the row itself does not count;
    what has nothing before it gets NULL.
    """
    earlier = (Window.partitionBy(*keys).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    before = rows.groupBy(*keys, bucket).agg(combine(F.col(value)).alias("_total")) \
        .select(*keys, bucket, combine(F.col("_total")).over(earlier).alias("_before")) \
        .filter(F.col("_before").isNotNull())
    inside = (Window.partitionBy(*keys, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0 if own else -1))
    both = rows.withColumn("_inside", combine(F.col(value)).over(inside)) \
        .join(before, [*keys, bucket], "left")
    if combine is F.sum:
        total = F.coalesce(F.col("_inside") + F.col("_before"), "_inside", "_before")
    else:
        total = F.when(F.col("_inside") >= F.col("_before"), F.col("_inside")) \
            .otherwise(F.coalesce("_before", "_inside"))
    return both.withColumn(name, total).select(*rows.columns, name)
