"""Streaming jobs over the landed feeds.

Each job reads a landed table as a file stream, removes redelivered rows with Structured
Streaming's own deduplication state (kept in the checkpoint, so a restart neither forgets nor
re-emits a key), joins static lookups, and hands each micro-batch to an idempotent sink from
:mod:`reelhouse.streaming.sinks`. A job started again with the same checkpoint continues where it
stopped. No watermark is used: rows are never dropped for arriving late, so deduplication state
grows with the number of distinct ids; on a cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_key
from ..operators import changes as Ch
from ..session import stored
from ..sources.landing import read_source
from ..sources.schemas import SOURCE_SCHEMAS
from .sinks import PartedTable, SummedTable


def read_feed(spark: SparkSession, folder: str, name: str,
              files_per_batch: int | None = None) -> DataFrame:
    """Stream the table ``name`` arriving in ``folder``: files ``name*.parquet``, or folders of
    part files with such names."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name}*.parquet")


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its output."""

    out: str
    available_now: bool = True

    @property
    def checkpoint(self) -> str:
        return f"{self.out}/_checkpoint"

    def run(self, stream: DataFrame, handler, name: str) -> None:
        writer = (stream.writeStream.foreachBatch(handler)
                  .option("checkpointLocation", f"{self.checkpoint}/{name}"))
        query = (writer.trigger(availableNow=True) if self.available_now else writer).start()
        query.awaitTermination()


def _rental_stores(spark: SparkSession, lookup_root: str) -> DataFrame:
    """The store of each rental's copy, written once for all batches, in order of rental_id, so that
    a batch reads only the range of rentals it pays for."""
    src = read_source(spark, lookup_root)
    stores = (src.rental.select("rental_id", "inventory_id")
              .join(src.inventory.select("inventory_id", "store_id"), "inventory_id")
              .select("rental_id", "store_id"))
    return stored(stores.repartitionByRange("rental_id").sortWithinPartitions("rental_id"),
                  "rental-stores")


def store_daily_revenue(spark: SparkSession, feed_folder: str, lookup_root: str,
                        run: StreamRun, files_per_batch: int | None = None) -> DataFrame:
    """Payments streamed into daily revenue per store of the rented copy. Rentals are those known
    when the job starts."""
    table = SummedTable(f"{run.out}/store_daily_revenue", ["day", "store_id"],
                        ["revenue", "payments"], partition=month_key("day"))
    stores = _rental_stores(spark, lookup_root)
    payments = (read_feed(spark, feed_folder, "payment", files_per_batch)
                .dropDuplicates(["payment_id"])
                .filter(F.col("rental_id").isNotNull())
                .select("rental_id", F.to_date("payment_date").alias("day"),
                        F.col("amount").cast("decimal(15,2)").alias("revenue"),
                        F.lit(1).cast("long").alias("payments")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            first, last = batch.agg(F.min("rental_id"), F.max("rental_id")).first()
            paid = stores.filter(F.col("rental_id").between(F.lit(first), F.lit(last)))
            table.apply(batch.join(paid, "rental_id").drop("rental_id"), batch_id)
        finally:
            batch.unpersist()

    run.run(payments, handle, "payments")
    return _read_or_empty(spark, table, "day date, store_id long, revenue decimal(15,2), "
                                        "payments long")


def payment_rollup(spark: SparkSession, feed_folder: str, run: StreamRun,
                   files_per_batch: int | None = None) -> DataFrame:
    """Payments streamed into a monthly total per customer, rewriting only touched months."""
    table = SummedTable(f"{run.out}/payment_rollup", ["year_month", "customer_id"],
                        ["total_payments", "total_amount"], partition="year_month")
    payments = (read_feed(spark, feed_folder, "payment", files_per_batch)
                .dropDuplicates(["payment_id"])
                .select(month_key("payment_date").alias("year_month"), "customer_id",
                        F.lit(1).cast("long").alias("total_payments"),
                        F.col("amount").cast("decimal(15,2)").alias("total_amount")))
    run.run(payments, lambda df, batch_id: table.apply(df, batch_id), "payments")
    sums = _read_or_empty(spark, table, "year_month int, customer_id long, total_payments long, "
                                        "total_amount decimal(15,2)")
    avg = F.round(F.col("total_amount") / F.col("total_payments").cast("decimal(20,0)"), 2)
    return sums.withColumn("avg_payment", avg.cast("decimal(10,2)"))


def open_rentals_by_store(spark: SparkSession, feed_folder: str, lookup_root: str,
                          run: StreamRun, files_per_batch: int | None = None) -> DataFrame:
    """Rentals streamed into rental, open-rental and distinct-customer counts per store.

    Two streams share the feed: one deduplicates rentals by id, the other deduplicates
    (store, customer) pairs, each in its own checkpointed state.
    """
    copies = read_source(spark, lookup_root).inventory.select("inventory_id", "store_id")
    counts = SummedTable(f"{run.out}/store_rentals", ["store_id"], ["rentals", "open_rentals"])
    people = SummedTable(f"{run.out}/store_customers", ["store_id"], ["customers"])
    rentals = (read_feed(spark, feed_folder, "rental", files_per_batch)
               .dropDuplicates(["rental_id"]).join(copies, "inventory_id")
               .select("store_id", F.lit(1).cast("long").alias("rentals"),
                       F.col("return_date").isNull().cast("long").alias("open_rentals")))
    pairs = (read_feed(spark, feed_folder, "rental", files_per_batch)
             .join(copies, "inventory_id").select("store_id", "customer_id")
             .dropDuplicates(["store_id", "customer_id"])
             .select("store_id", F.lit(1).cast("long").alias("customers")))
    run.run(rentals, lambda df, batch_id: counts.apply(df, batch_id), "rentals")
    run.run(pairs, lambda df, batch_id: people.apply(df, batch_id), "customers")
    left = _read_or_empty(spark, counts, "store_id long, rentals long, open_rentals long")
    right = _read_or_empty(spark, people, "store_id long, customers long")
    return (left.join(right, "store_id", "full")
            .select("store_id", F.coalesce("rentals", F.lit(0)).alias("rentals"),
                    F.coalesce("open_rentals", F.lit(0)).alias("open_rentals"),
                    F.coalesce("customers", F.lit(0)).alias("customers")))


def rental_dedup(spark: SparkSession, feed_folder: str, run: StreamRun,
                 files_per_batch: int | None = None) -> DataFrame:
    """Land the rental feed into a clean table holding each rental once (append-only file sink
    with exactly-once commits)."""
    stream = read_feed(spark, feed_folder, "rental", files_per_batch).dropDuplicates(["rental_id"])
    target = f"{run.out}/rentals"
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", target)
              .option("checkpointLocation", f"{run.checkpoint}/rental_dedup"))
    query = (writer.trigger(availableNow=True) if run.available_now else writer).start()
    query.awaitTermination()
    return spark.read.schema(SOURCE_SCHEMAS["rental"]).parquet(target)


def sync_film_text(spark: SparkSession, feed_folder: str, film_root: str, run: StreamRun,
                   files_per_batch: int | None = None) -> DataFrame:
    """Keep the film search copy in step with the change feed: each micro-batch's events apply
    in seq order to the films they name, and only the parts of the copy with such films are
    written again."""
    film_text = PartedTable(
        f"{run.out}/film_text", "film_id", Ch.FILM_TEXT_SCHEMA,
        start=lambda s: Ch.film_text_from_film(read_source(s, film_root).film))
    events = read_feed(spark, feed_folder, "film_change", files_per_batch).dropDuplicates(["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        film_text.apply(batch, ["old_film_id", "new_film_id"], batch_id, Ch.apply_film_changes)

    run.run(events, handle, "film_change")
    return film_text.latest(spark)


def _read_or_empty(spark: SparkSession, table: SummedTable, schema: str) -> DataFrame:
    found = table.read(spark)
    return found if found is not None else spark.createDataFrame([], schema)
