"""Reading the landed extracts.

Every table is read with its declared schema; Catalyst prunes columns and pushes filters into the
Parquet scan from there. Redelivered copies in the feeds that can repeat are removed by their
identifying column, which the extracts promise marks exact copies. ``dropDuplicates`` is a hash
aggregate with a map-side partial step, so even a hot id is collapsed before it is shuffled, and the
result stays hash-partitioned by the id for the joins that follow on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import REDELIVERY_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table exactly as delivered, typed by its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def drop_redeliveries(df: DataFrame, name: str) -> DataFrame:
    """Keep one row per identical group. Tables that cannot repeat are returned as they are."""
    key = REDELIVERY_KEYS.get(name)
    return df.dropDuplicates([key]) if key else df


@dataclass
class Source:
    """The source model: one DataFrame per landed table, redeliveries removed, plus the tables
    exactly as delivered (``raw``) for work that repeats cannot change, such as minima."""

    tables: dict[str, DataFrame]
    root: str
    raw: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self.__dict__["tables"][name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def split_by(self, name: str, column: str) -> tuple[DataFrame, DataFrame]:
        """Table ``name`` in two parts: rows with a ``column``, and rows without.

        The first part is brought together by ``column`` to find its redeliveries, which are alike
        in it too, so a join on ``column`` can follow without shuffling the rows again.
        """
        has = F.col(column).isNotNull()
        if self.tables[name] is self.raw[name]:
            return self.tables[name].filter(has), self.tables[name].filter(~has)
        return (self.raw[name].filter(has).repartition(column)
                .dropDuplicates([column, REDELIVERY_KEYS[name]]),
                drop_redeliveries(self.raw[name].filter(~has), name))


def read_source(spark: SparkSession, root: str, dedupe: bool = True,
                persist_feeds: bool = False) -> Source:
    """Typed scan of the twelve source tables under ``root``.

    With ``persist_feeds`` the deduplicated feeds are persisted (memory, spilling to disk), so
    every job of a session shares one deduplication shuffle per feed.
    """
    tables, raw = {}, {}
    for name in SOURCE_TABLES:
        df = read_raw(spark, root, name)
        raw[name] = df
        clean = drop_redeliveries(df, name) if dedupe else df
        if persist_feeds and name in REDELIVERY_KEYS and dedupe:
            clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
        tables[name] = clean
    return Source(tables=tables, root=root, raw=raw)
