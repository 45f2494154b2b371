"""Idempotent sinks for ``foreachBatch``: tables kept as running sums per key, and tables of which
each micro-batch replaces the parts it touches.

Structured Streaming replays a micro-batch after a failure with the same id and the same rows. A
sink stays exactly-once if applying batch ``n`` twice gives the same table. Both sinks here first
stage what batch ``n`` will write, computed from the table as it stood before ``n``, and never
recompute a staging that was committed; then they apply the staging, which is itself a
replace-by-key write. A replay therefore rewrites identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import committed_folders, has_table, matching

_PART = "_part"
_LIST = "part int, batch long"


def committed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` if a write to it was completed, else None."""
    return spark.read.parquet(path) if committed_folders(spark, path) else None


class SummedTable:
    """A table holding, per key, running sums of the delta rows written by each micro-batch.

    ``partition`` is a key column, or an expression over the keys, whose values split the table (e.g.
    the month): a batch rewrites only the partitions its deltas touch, by dynamic partition
    overwrite.
    """

    def __init__(self, path: str, keys: list[str], sums: list[str],
                 partition: str | Column | None = None):
        self.path, self.keys, self.sums, self.partition = path, keys, sums, partition

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def read(self, spark: SparkSession) -> DataFrame | None:
        found = self._current(spark)
        return None if found is None else found.select(*self.keys, *self.sums)

    def _current(self, spark: SparkSession) -> DataFrame | None:
        """The table's rows. Overwriting single partitions leaves no marker of completion; a write
        that was cut short is repeated from its completed staging before the next batch."""
        return spark.read.parquet(self.data_path) if has_table(spark, self.data_path) else None

    def apply(self, deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        staged_path = f"{self.path}/_staging/batch={batch_id}"
        staged = committed(spark, staged_path)
        if staged is None:
            deltas = deltas.persist()
            try:
                self._merged(deltas).write.mode("overwrite").parquet(staged_path)
            finally:
                deltas.unpersist()
            staged = spark.read.parquet(staged_path)
        (staged.hint("rebalance", _PART)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(_PART).parquet(self.data_path))

    def _merged(self, deltas: DataFrame) -> DataFrame:
        spark = deltas.sparkSession
        part = F.lit(0) if self.partition is None else self.partition
        part = F.col(part) if isinstance(part, str) else part
        # Sums keep the type of their delta column, so every batch writes the same schema.
        types = {c: deltas.schema[c].dataType for c in self.sums}
        summed = [F.sum(c).cast(types[c]).alias(c) for c in self.sums]
        batch = deltas.groupBy(*self.keys).agg(*summed).withColumn(_PART, part)
        current = self._current(spark)
        if current is None:
            return batch
        touched = current.join(batch.select(_PART).distinct(), _PART, "left_semi")
        both = touched.select(*self.keys, *self.sums).unionByName(batch.drop(_PART))
        return both.groupBy(*self.keys).agg(*summed).withColumn(_PART, part)


class PartedTable:
    """A table split into ``parts`` by a hash of its ``key``. A micro-batch writes anew only the
    parts its rows touch; the others stay where earlier batches wrote them.

    Each batch ends by writing its list of parts, which says in which batch's folder each part is.
    A batch without a list was cut short, and is not seen. ``start`` makes the table that the first
    batch changes; ``schema`` is its schema.
    """

    def __init__(self, path: str, key: str, schema: str, start, parts: int = 64):
        self.path, self.key, self.schema = path, key, schema
        self.start, self.parts = start, parts

    def latest(self, spark: SparkSession) -> DataFrame:
        found = self._parts_before(spark, None)
        return self.start(spark) if found is None else self._read(spark, found)

    def apply(self, rows: DataFrame, keys: list[str], batch_id: int, step) -> None:
        """Replace the parts touched by ``rows`` with ``step(their rows, rows)``. The columns
        ``keys`` of ``rows`` name every key that ``step`` may change, remove or add."""
        spark = rows.sparkSession
        if committed_folders(spark, f"{self.path}/lists/batch={batch_id}"):
            return
        found = self._parts_before(spark, batch_id)
        if found is None:
            found = self._write(self.start(spark), {}, -1)
        rows = rows.persist()
        try:
            parts = rows.select(F.explode(F.array(*map(self._part, keys))).alias(_PART))
            touched = {row[_PART] for row in parts.distinct().collect()}
            before = self._read(spark, {p: n for p, n in found.items() if p in touched})
            rest = {p: n for p, n in found.items() if p not in touched}
            self._write(step(before, rows), rest, batch_id)
        finally:
            rows.unpersist()

    def _part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(self.parts)).cast("int")

    def _read(self, spark: SparkSession, found: dict[int, int]) -> DataFrame:
        folders = [f"{self.path}/data/batch={n}/{_PART}={part}" for part, n in found.items()]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*folders)

    def _write(self, table: DataFrame, rest: dict[int, int], batch_id: int) -> dict[int, int]:
        """Write the parts in ``table`` and a list of them and the ``rest``; returns that list."""
        spark, target = table.sparkSession, f"{self.path}/data/batch={batch_id}"
        (table.withColumn(_PART, self._part(self.key)).hint("rebalance", _PART)
         .write.mode("overwrite").partitionBy(_PART).parquet(target))
        written = matching(spark, f"{target}/{_PART}=*")
        found = rest | {int(folder.rpartition("=")[2]): batch_id for folder in written}
        (spark.createDataFrame(list(found.items()), _LIST).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/lists/batch={batch_id}"))
        return found

    def _parts_before(self, spark: SparkSession, batch_id: int | None) -> dict[int, int] | None:
        """The newest list, of those before ``batch_id`` if it is given; None if there is none."""
        folders = committed_folders(spark, f"{self.path}/lists/batch=*")
        batches = [n for n in (int(f.rpartition("=")[2]) for f in folders)
                   if batch_id is None or n < batch_id]
        if not batches:
            return None
        newest = f"{self.path}/lists/batch={max(batches)}"
        return dict(map(tuple, spark.read.schema(_LIST).parquet(newest).collect()))
