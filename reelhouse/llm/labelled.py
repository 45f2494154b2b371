"""Which labelled rows a model may learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring a model: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows_of_each(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(doc_id, text, label) of about ``most`` documents of each label that are not held out, or
    of all if a label has no more.

    ``labels`` has doc_id and label. Rows are taken in the order of a hash of their id, up to the
    share of the label's rows that gives ``most``, so a rare label is never crowded out.
    """
    usable = labels.filter("label is not null").filter(~held_out(F.col("doc_id"))) \
        .dropDuplicates(["doc_id"]).select("doc_id", "label")
    sizes = usable.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    chosen = usable.join(F.broadcast(sizes), "label").filter(place * F.col("n") < most)
    return documents.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", "label")), "doc_id")


def training_rows(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents that are not held out.

    ``labels`` has doc_id and label. Rows are taken in the order of a hash of their id, so the
    choice does not depend on the partitions. The bound limits what a model's table can hold.
    """
    chosen = labels.filter("label is not null").filter(~held_out(F.col("doc_id"))) \
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def text_rows(documents: DataFrame, with_rows: bool) -> tuple[DataFrame, str]:
    """(doc_id, text) of all rows, or doc_id and the whole row as ``row``; and what ``row`` adds
    to a schema. Carrying rows along spares a join back to the documents."""
    doc_id = F.col("doc_id").cast("long")
    if not with_rows:
        return documents.select(doc_id, "text"), ""
    rows = documents.select(doc_id, F.struct("*").alias("row"))
    return rows, f", row {rows.schema['row'].dataType.simpleString()}"


def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of ``text_rows`` as doc_id, text and, where it is there, row; nothing is copied."""
    if "row" not in batch.schema.names:
        return batch
    row = batch.column("row")
    return pa.RecordBatch.from_arrays([batch.column(0), row.field("text"), row],
                                      names=["doc_id", "text", "row"])
