"""Hard negatives for contrastive training: other-label vectors almost as near as a positive.

All vectors are stored as blocks in the order of a Hilbert curve, so that a block holds vectors of
similar directions. Each block carries a zone map, the least and greatest value per dimension. From
an anchor and a zone map, interval arithmetic gives bounds of every inner product with the block;
an anchor reads only blocks whose bounds reach into one of the score windows it looks for.

The positives are looked for first, then the negatives in a window below each positive's score. Both
searches begin with what the anchor's own block holds, which narrows the windows. Anchors are a
stated set of queries: they meet the blocks in tiles of bounded size, and each tile sends on no
more than the best rows of each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored

BLOCK_ROWS = 1024
CHUNK_ANCHORS = 512
ZONE_GROUP = 512
CURVE_DIMENSIONS, CURVE_BITS = 8, 7

_BLOCK = ("block long, n int, ids array<long>, labels array<long>, anchors array<boolean>, "
          "vectors binary, low binary, high binary")
_ANCHOR = "anchor_id long, label long, vector binary, floor double, marks array<double>"
_CHUNK = "chunk long, n int, ids array<long>, labels array<long>, vectors binary, windows binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with whole coordinates from 0 to ``2**bits - 1``.

    From the highest bit down, each level of the curve mirrors or swaps the axes below it; undoing
    that, and then the Gray code over all axes, leaves the bits of the place.
    """
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def _curve_places(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of the directions of vectors, seen in a few fixed random projections."""
    random = np.random.default_rng(vectors.shape[1])
    seen = vectors @ random.normal(size=(vectors.shape[1], CURVE_DIMENSIONS))
    seen /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    cells = np.clip((seen + 3) / 6, 0, 0.999999) * (1 << CURVE_BITS)
    return hilbert_keys(cells.astype(np.int64), CURVE_BITS)


def _rows(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(ends, prepend=0)
    out = np.zeros((len(ends), max(1, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _table(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw).reshape(n, -1)


def _products(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of rows; the shorter rows end in zeros."""
    width = min(vectors.shape[1], others.shape[1])
    return vectors[:, :width] @ others[:, :width].T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(at) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _blocks(rows: DataFrame) -> DataFrame:
    """Stored blocks of ``rows`` (vec_id, label, vector, anchor) along the Hilbert curve."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            matrix = _rows(vectors.flatten().to_numpy(), np.cumsum(vectors.value_lengths()))
            yield batch.append_column("place", pa.array(_curve_places(matrix)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                vectors = batch.column("vector")
                matrix = _rows(vectors.flatten().to_numpy(), np.cumsum(vectors.value_lengths()))
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "n": len(matrix), "ids": batch.column("vec_id").to_numpy(),
                    "labels": batch.column("label").to_numpy(),
                    "anchors": batch.column("anchor").to_pylist(), "vectors": matrix.tobytes(),
                    "low": matrix.min(0).tobytes(), "high": matrix.max(0).tobytes()}],
                    schema=pa.schema([
                        ("block", pa.int64()), ("n", pa.int32()), ("ids", pa.list_(pa.int64())),
                        ("labels", pa.list_(pa.int64())), ("anchors", pa.list_(pa.bool_())),
                        ("vectors", pa.binary()), ("low", pa.binary()), ("high", pa.binary())]))
                block += 1

    columns = "vec_id long, label long, vector array<double>, anchor boolean"
    ordered = rows.mapInArrow(places, f"{columns}, place long") \
        .repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").drop("place")
    return stored(ordered.mapInArrow(build, _BLOCK), "vector-blocks")


def _anchors(blocks: DataFrame, positives: int, negatives: int) -> DataFrame:
    """The anchors, with what their own blocks say of the scores to expect.

    ``floor`` is the score of the last of ``positives`` rows of the anchor's label, and ``marks``
    is every score of another label that ends a run of ``negatives``, from the highest down.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, labels = np.array(row["ids"]), np.array(row["labels"])
            vectors, chosen = _table(row["vectors"], row["n"]), np.flatnonzero(row["anchors"])
            for at, scores in zip(chosen, _products(vectors[chosen], vectors), strict=True):
                same = labels == labels[at]
                others = np.sort(scores[~same])[::-1]
                same[at] = False
                alike = np.sort(scores[same])[::-1]
                floor = alike[positives - 1] if len(alike) >= positives else -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[at]]), pa.array([labels[at]]),
                     pa.array([vectors[at].tobytes()], pa.binary()), pa.array([float(floor)]),
                     pa.array([others[negatives - 1::negatives]], pa.list_(pa.float64()))],
                    names=["anchor_id", "label", "vector", "floor", "marks"])

    return stored(blocks.select("n", "ids", "labels", "anchors", "vectors").mapInArrow(find, _ANCHOR),
                  "anchors")


def _search(anchors: DataFrame, blocks: DataFrame, best: int, same_label: bool) -> DataFrame:
    """The ``best`` rows of each window of each anchor: (anchor_id, slot, rank, vec_id, score).

    ``anchors`` has anchor_id, label, vector and windows, an array of (low, high) in hundredths of
    a score; rows count if they have the anchor's label or, without ``same_label``, another.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK_ANCHORS):
                rows = whole.slice(at, CHUNK_ANCHORS).to_pylist()
                raw = [np.frombuffer(r["vector"]) for r in rows]
                vectors = _rows(np.concatenate(raw), np.cumsum([len(v) for v in raw]))
                windows = np.full((len(rows), max(len(r["windows"]) for r in rows), 2), np.nan)
                for window, row in zip(windows, rows, strict=True):
                    window[:len(row["windows"])] = [(w["low"], w["high"]) for w in row["windows"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([len(rows)], pa.int32()),
                     *(pa.array([[r[c] for r in rows]], pa.list_(pa.int64()))
                       for c in ("anchor_id", "label")),
                     pa.array([vectors.tobytes()], pa.binary()),
                     pa.array([windows.tobytes()], pa.binary())],
                    names=["chunk", "n", "ids", "labels", "vectors", "windows"])
                chunk += 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors = _table(row["vectors"], row["n"])
            low, high = np.moveaxis(_table(row["windows"], row["n"]).reshape(row["n"], -1, 2), 2, 0)
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            for zone in row["zones"]:
                least, most = (np.frombuffer(zone[side])[None] for side in ("low", "high"))
                top = 100 * (_products(up, most) + _products(down, least))
                bottom = 100 * (_products(up, least) + _products(down, most))
                wanted = np.flatnonzero(((top >= low) & (bottom <= high)).any(1))
                if len(wanted):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["chunk"]]), pa.array([zone["block"]]),
                         pa.array([wanted], pa.list_(pa.int32()))],
                        names=["chunk", "block", "wanted"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            chosen, found = row["wanted"], []
            ids, labels = np.array(row["ids"]), np.array(row["labels"])
            scores = _products(_table(row["vectors"], row["n"])[chosen],
                               _table(row["others"], row["n_others"]))
            windows = _table(row["windows"], row["n"]).reshape(row["n"], -1, 2)[chosen]
            other_ids, other_labels = np.array(row["other_ids"]), np.array(row["other_labels"])
            for anchor, label, products, slots in zip(ids[chosen], labels[chosen], scores, windows,
                                                      strict=True):
                usable = (other_labels == label) & (other_ids != anchor) if same_label \
                    else other_labels != label
                for slot, (low, high) in enumerate(slots):
                    at = np.flatnonzero(usable & (100 * products >= low) & (100 * products <= high))
                    at = at[_best(products[at], other_ids[at], best)]
                    found.append((np.full(len(at), anchor), np.full(len(at), slot, np.int32),
                                  other_ids[at], products[at]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)],
                names=["anchor_id", "slot", "vec_id", "score"])

    asked = stored(anchors.select("anchor_id", "label", "vector", "windows")
                   .repartitionByRange("anchor_id").mapInArrow(chunks, _CHUNK), "anchor-chunks")
    zones = blocks.select("block", "low", "high")
    groups = max(1, -(-zones.count() // ZONE_GROUP))
    zones = zones.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group")) \
        .agg(F.collect_list(F.struct("block", "low", "high")).alias("zones"))
    tiles = asked.withColumn("group", F.explode(F.expr(f"sequence(0L, {groups - 1}L)"))) \
        .join(zones, "group").select("chunk", "n", "vectors", "windows", "zones") \
        .mapInArrow(choose, "chunk long, block long, wanted array<int>")
    read = blocks.select("block", F.col("n").alias("n_others"), F.col("ids").alias("other_ids"),
                         F.col("labels").alias("other_labels"), F.col("vectors").alias("others"))
    found = stored(tiles, "tiles").join(asked, "chunk").join(read, "block").drop("chunk", "block") \
        .mapInArrow(scan, "anchor_id long, slot int, vec_id long, score double")
    place = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= best)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5,
                        negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best negatives in a window of scores.

    ``vectors`` has vec_id, label and vector, with whole numbers as components so that scores
    (inner products) are exact up to 2**53; ``anchor`` says which rows are anchors. Positives are
    the ``positives`` other rows of the anchor's label with the highest scores; negatives the first
    ``negatives`` rows of another label that score between ``low`` and ``high`` per cent of the
    positive, highest first. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score;
    a positive without any negative in its window, as one with a score below 0, gives no row. Rows
    without id, label or vector, or with a null, NaN or infinite component, take no part. Of rows
    with one vec_id only one counts. Shorter vectors count as if they ended in zeros. Other columns
    are ignored, and an empty table gives no rows.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("vector").cast("array<double>"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor")) \
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound) \
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")) \
        .select("vec_id", "row.*")
    blocks = _blocks(rows)
    anchors = _anchors(blocks, positives, negatives)

    window = F.struct((F.col("floor") * 100).alias("low"), F.lit(float("inf")).alias("high"))
    alike = stored(_search(anchors.withColumn("windows", F.array(window)), blocks, positives, True),
                   "positives")
    # Two marks below the upper end of a window there are enough negatives between them already.
    most = F.col("score") * high
    mark = F.get(F.filter("marks", lambda m: m * 100 <= most), F.lit(1)) * 100
    sought = anchors.select("anchor_id", "marks").join(alike, "anchor_id").select(
        "anchor_id", F.struct("rank", F.greatest(F.col("score") * low, mark).alias("low"),
                              most.alias("high")).alias("window"))
    sought = sought.groupBy("anchor_id").agg(F.array_sort(F.collect_list("window")).alias("windows"))
    found = _search(anchors.join(sought, "anchor_id"), blocks, negatives, False)
    known = alike.select("anchor_id", (F.col("rank") - 1).alias("slot"),
                         F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
