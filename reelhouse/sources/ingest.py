"""Landing the raw extracts as typed, clean source tables.

Each extract is read with its declared schema. Exact repeats are removed (a hash aggregate over
the whole row, combined map-side, so a hot duplicated row never reaches one reducer whole). Rows
that break a declared value rule are set aside with the rules they broke; every other row is
written unchanged. Tables are written under a new version that is published only when all of
them are written, so a rerun over the same input gives the same tables and a stopped run leaves
nothing visible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.integrity import rule_broken
from ..plans import tables as T
from .conform import conform
from .landing import read_raw
from .schemas import DECLARED_RULES, REDELIVERY_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES, Rule


def broken_rules(table: str, rules: tuple[Rule, ...] = DECLARED_RULES) -> F.Column:
    """Array of ``column:rule`` names a row breaks (empty when it breaks none)."""
    checks = [F.when(rule_broken(r), F.lit(f"{r.column}:{r.kind}"))
              for r in rules if r.table == table]
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def ingest_source_tables(spark: SparkSession, root: str, target_root: str,
                         tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Write ``source/<table>`` and ``quarantine/<table>`` for every extract under a new
    published version of ``target_root``; returns per table the rows read, exact repeats
    dropped, rows quarantined and rows written, which always balance:
    ``rows_read = duplicates_dropped + rows_quarantined + rows_written``."""
    version = T.new_version()
    base = f"{target_root}/{version}"
    report = []
    for name in tables:
        raw = read_raw(spark, root, name)
        flagged = (raw.dropDuplicates().withColumn("_broken", broken_rules(name))
                   .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            (flagged.filter(F.size("_broken") == 0).drop("_broken")
             .write.mode("errorifexists").parquet(f"{base}/source/{name}"))
            (flagged.filter(F.size("_broken") > 0)
             .withColumnRenamed("_broken", "broken_rules")
             .write.mode("errorifexists").parquet(f"{base}/quarantine/{name}"))
        finally:
            flagged.unpersist()
        read = T.count_rows(raw)
        written = T.count_rows(spark.read.parquet(f"{base}/source/{name}"))
        held = T.count_rows(spark.read.parquet(f"{base}/quarantine/{name}"))
        report.append((name, read, read - held - written, held, written))
    T.mark_published(spark, target_root, version)
    return spark.createDataFrame(report, "table_name string, rows_read long, "
                                         "duplicates_dropped long, rows_quarantined long, "
                                         "rows_written long")


def load_text_batch(batch: DataFrame, table: str, target_root: str,
                    now: dt.datetime) -> DataFrame:
    """Load rows that arrive as text into an empty ``table``, and return the table.

    Columns may be missing or in another order. Missing ones get their declared defaults, and
    ``last_update`` gets ``now``; a NULL that the batch holds stays NULL. Rows with a value that is
    none of the column's type, without a required id, or that break a declared value rule are
    refused whole. Accepted rows are written as ``source/<table>``, refused ones with the rules they
    broke as ``quarantine/<table>``, under a new published version of ``target_root``.
    """
    given = [f for f in SOURCE_SCHEMAS[table].fields if f.name in batch.columns]
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in given}
    wrong = [F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"{f.name}:type"))
             for f in given]
    wrong += [F.when(F.col(f.name).isNull(), F.lit(f"{f.name}:not_null"))
              for f in given if not f.nullable]
    checked = batch.select(*[value.alias(name) for name, value in typed.items()],
                           F.filter(F.array(*wrong), lambda x: x.isNotNull()).alias("_wrong"))
    rows = conform(checked, table, now, keep=("_wrong",))
    rows = rows.withColumn("broken_rules", F.array_union("_wrong", broken_rules(table)))
    version = T.new_version()
    path = f"{target_root}/{version}/source/{table}"
    rows.filter(F.size("broken_rules") == 0).drop("_wrong", "broken_rules") \
        .write.mode("errorifexists").parquet(path)
    rows.filter(F.size("broken_rules") > 0).drop("_wrong") \
        .write.mode("errorifexists").parquet(f"{target_root}/{version}/quarantine/{table}")
    T.mark_published(batch.sparkSession, target_root, version)
    return batch.sparkSession.read.schema(SOURCE_SCHEMAS[table]).parquet(path)


def redelivered_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per feed that can repeat: each identifying value carried by more than one row, with its
    number of copies."""
    parts = []
    for name, key in REDELIVERY_KEYS.items():
        parts.append(read_raw(spark, root, name).groupBy(key)
                     .agg(F.count(F.lit(1)).alias("copies"))
                     .filter(F.col("copies") > 1)
                     .select(F.lit(name).alias("table_name"),
                             F.col(key).cast("long").alias("key_value"), "copies"))
    return reduce(DataFrame.unionByName, parts)


def deduplicate_landed_rows(spark: SparkSession, root: str, target_root: str) -> DataFrame:
    """Write each repeating feed with every distinct row once under a new published version of
    ``target_root``; returns the redelivered key values and their copy counts."""
    version = T.new_version()
    for name in REDELIVERY_KEYS:
        (read_raw(spark, root, name).dropDuplicates()
         .write.mode("errorifexists").parquet(f"{target_root}/{version}/{name}"))
    T.mark_published(spark, target_root, version)
    return redelivered_keys(spark, root)


def clean_source(spark: SparkSession, target_root: str):
    """The source model from the newest published ingestion under ``target_root``.

    Those tables hold each distinct row once already, so no deduplication shuffle is planned;
    this is the reader to use for repeated jobs over very large extracts. Rows that were set aside
    for breaking a rule are part of the source all the same: reports must not lose them.
    """
    from .landing import Source

    version = T.latest_version(spark, target_root)
    if version is None:
        raise FileNotFoundError(f"no published ingestion under {target_root}")
    tables = {name: spark.read.schema(SOURCE_SCHEMAS[name])
              .parquet(*(f"{target_root}/{version}/{part}/{name}"
                         for part in ("source", "quarantine")))
              for name in SOURCE_TABLES}
    return Source(tables=tables, root=target_root, raw=tables)
