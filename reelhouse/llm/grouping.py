"""Compare the rows of many groups pair by pair, in tasks of bounded size.

``deal`` copies rows to cells so that every pair of one group meets in exactly one cell. A group of
up to ``limit`` rows is one cell. A larger group is dealt into blocks, and each pair of blocks is a
cell of its own: no task holds more than about twice ``limit`` rows of a group, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.textbatch import spread


def deal(rows: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Copies ``rows`` to cells: adds ``cell`` and ``block``. Groups of one row are left out.

    Two rows of a cell are a pair to compare if their ``block`` is -1 or differs. Pass narrow rows
    here and join wide columns to the result, which holds only rows that have company.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / limit).cast("int")
    dealt = rows.join(sizes, group).withColumn("_blocks", blocks) \
        .withColumn("_own", F.pmod(F.xxhash64(F.lit(7), member), "_blocks").cast("int")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    return dealt.select(
        *rows.columns,
        F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("cell"),
        F.when(F.col("_own") == F.col("_other"), -1).otherwise(F.col("_own")).alias("block"))


def gather(dealt: DataFrame) -> DataFrame:
    """Brings the rows of each cell together, for ``whole_cells``."""
    return dealt.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 4000) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that each holds complete cells, about ``rows`` rows at a time."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            cells = batch.column("cell").to_numpy()
            cut = int(np.argmax(cells == cells[-1]))
            if held and held[-1].column("cell")[-1].as_py() != cells[0]:
                yield pa.concat_batches(held)
                held = []
            if cut:
                yield pa.concat_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def pairs(batch: pa.RecordBatch, most: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j), i before j, of all pairs to compare, at most about ``most`` at once."""
    cells, blocks = batch.column("cell").to_numpy(), batch.column("block").to_numpy()
    ends = np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells))
    later = ends[np.searchsorted(ends, np.arange(len(cells)), "right")] \
        - np.arange(len(cells)) - 1
    total, first = np.cumsum(later), 0
    while first < len(cells):
        base = total[first] - later[first]
        last = max(first + 1, int(np.searchsorted(total, base + most, "right")))
        rows = np.arange(first, last)
        i = np.repeat(rows, later[first:last])
        j = spread(rows + 1, later[first:last])
        keep = (blocks[i] < 0) | (blocks[i] != blocks[j])
        if keep.any():
            yield i[keep], j[keep]
        first = last


def join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give all positions that the pairs (i, j) connect the smallest label among them."""
    while True:
        low = np.minimum(labels[i], labels[j])
        if (labels[i] == low).all() and (labels[j] == low).all():
            while (labels != labels[labels]).any():
                labels = labels[labels]
            return labels
        for side in (i, j):
            np.minimum.at(labels, labels[side], low)
            np.minimum.at(labels, side, low)
        labels = labels[labels]


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
