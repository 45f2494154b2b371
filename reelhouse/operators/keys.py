"""Surrogate keys and insert-if-absent appends.

``assign_surrogate_keys`` numbers rows 1..n in natural-key order without a single-partition
window. The natural key's range is cut into buckets at approximate quantiles (only the cut points,
at most a few hundred numbers, reach the driver); rows are numbered within their bucket by a window
partitioned by bucket, and each bucket's offset is a running total over the small table of bucket
sizes. The key of a row is its rank in natural-key order, so it does not depend on where the cuts
fall, on partitioning or on parallelism: a rerun on the same input gives every row the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions

MAX_BUCKETS = 256


def _bucket_of(key: F.Column, cuts: list, offset: int = 0) -> F.Column:
    """Number of ``cuts`` below ``key``, as a balanced tree of comparisons (log2 of the number
    of cuts per row)."""
    if not cuts:
        return F.lit(offset)
    mid = len(cuts) // 2
    return (F.when(key <= F.lit(cuts[mid]), _bucket_of(key, cuts[:mid], offset))
            .otherwise(_bucket_of(key, cuts[mid + 1:], offset + mid + 1)))


def assign_surrogate_keys(df: DataFrame, natural_key: str, key_name: str,
                          buckets: int | None = None,
                          key_values: DataFrame | None = None) -> DataFrame:
    """Add ``key_name``: a dense 1..n integer in order of the unique column ``natural_key``.

    ``key_values`` may name a cheaper source of exactly the same key values (for instance the
    base table before lookups were left-joined on) for finding cut points and bucket sizes.
    """
    n_buckets = max(1, min(buckets or shuffle_partitions(df.sparkSession), MAX_BUCKETS))
    cuts: list = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        source = key_values if key_values is not None else df
        found = source.select(F.percentile_approx(natural_key, probs, 10_000)).first()[0]
        cuts = sorted(set(v for v in (found or []) if v is not None))
    bucket = _bucket_of(F.col(natural_key), cuts)
    tagged = df.withColumn("_bucket", bucket)
    counted = key_values.withColumn("_bucket", bucket) if key_values is not None else tagged
    sizes = counted.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: the size of this table is bounded by the bucket count.
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(natural_key))
    return (tagged.withColumn("_rank", F.row_number().over(within))
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(key_name, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_rank", "_offset"))


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Append the rows whose key is not in ``target``; existing rows stay exactly as they are."""
    keys = [key] if isinstance(key, str) else list(key)
    fresh = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))
