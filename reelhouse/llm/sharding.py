"""Weighted rendezvous hashing of records over shards.

Every shard draws a pseudo-random number for a record's key, scaled by the shard's weight, and the
best draw takes the record. A new shard therefore takes records only into itself, and a removed
one gives up only its own. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096


def _draw(key: Column, shard: int, weight: float) -> Column:
    """An exponential waiting time with the shard's weight as its rate, and the shard's number."""
    part = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
    waiting = -F.log((part + F.lit(1.0)) / F.lit(2.0**53 + 1)) / F.lit(float(weight))
    return F.struct(waiting.alias("waiting"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes ``key``; a weight is a shard's share relative to others."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    draws = [_draw(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(documents: DataFrame, weights: Sequence[float],
                  new_weight: float = 1.0) -> DataFrame:
    """Puts every row (doc_id, text) into a shard by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law ("key"), shard, slot (a
    number from 0 without gaps within the shard) and grown_shard (the shard if one more, with
    ``new_weight``, is added). A null text has no bytes, and 0 as its checksum; a null doc_id is a
    key like any other. Rows with equal ids share a shard and take neighbouring slots. An empty
    table gives an empty result; other columns are ignored.

    Slots are numbered within hashed blocks of a shard, so that no task has to hold a whole shard.
    """
    block = F.pmod(F.xxhash64(F.lit(-1), "doc_id"), F.lit(BLOCKS)).cast("int").alias("block")
    counts = documents.select(shard_of(F.col("doc_id"), weights).alias("shard"), block) \
        .groupBy("shard", "block").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")
    offsets = counts.select("shard", "block", before.alias("before"))

    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"), block)
    in_block = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id")) - 1
    # At most one row of offsets per shard and block, whatever the number of documents.
    return placed.withColumn("in_block", in_block) \
        .join(F.broadcast(offsets), ["shard", "block"]) \
        .select("doc_id", "size", "text_crc32", "law", "shard",
                (F.col("before") + F.col("in_block")).alias("slot"), "grown_shard")
