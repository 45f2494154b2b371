"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to eight random dimensions and decoded to the nearest point of the E8
lattice, in several tables. A vector stands in its own lattice cell and in the neighbouring cells
nearest to it, so that vectors on either side of a border meet. Vectors that meet are compared by
exact cosine. Equal vectors are compared once for all their copies.

With the default tables, cells and probes, two vectors at a cosine of 0.98 miss each other in one
of about 100,000 cases; above it, less often.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.grouping import deal, gather, join_labels, pairs, whole_cells
from reelhouse.llm.textbatch import mix
from reelhouse.operators.graph import connected_components
from reelhouse.session import checkpoint_dir, stored

TABLES = 4
PROBES = 2
WIDTH = 1.3
CELL_ROWS = 2000
COMPARED = 6_400_000  # components of vectors that are compared at once


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    pairs_of_ones = [np.bincount([i, j], [a, b], 8)
                     for i, j in itertools.combinations(range(8), 2)
                     for a in (1, -1) for b in (1, -1)]
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.array([*pairs_of_ones, *halves])


ROOTS = _roots()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, and where the sum is odd round the
    coordinate with the largest error the other way."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(1) % 2)
    error = points[odd] - near[odd]
    worst = np.abs(error).argmax(1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8, the union of the even integer points and those shifted by 1/2."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def lattice_cells(vectors: np.ndarray, tables: int, probes: int, width: float) -> np.ndarray:
    """For each unit vector, hashes of its own and its ``probes`` next cells in every table."""
    out = []
    for table in range(tables):
        random = np.random.default_rng([table, vectors.shape[1]])
        points = vectors @ random.normal(size=(vectors.shape[1], 8)) / width
        own = nearest_lattice_point(points)
        steps = np.argsort(-((points - own) @ ROOTS.T), axis=1, kind="stable")[:, :probes]
        for cell in (own, *(own + ROOTS[steps[:, k]] for k in range(probes))):
            key = np.full(len(vectors), table, np.uint64)
            for column in (2 * cell).astype(np.int64).T:
                key = mix(key * np.uint64(31) + column.astype(np.uint64))
            out.append(key)
    return np.stack(out, axis=1).view(np.int64)


def near_embeddings(embeddings: DataFrame, cosine: float = 0.98, tables: int = TABLES,
                    probes: int = PROBES, width: float = WIDTH) -> DataFrame:
    """Links between rows (vec_id, embedding, label) of equal label with at least ``cosine``.

    Returns per row: vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id reachable by links) and kept (whether that is the row itself). A vector that is null,
    empty, zero or holds a null, NaN or infinite component, and a row without a label, links with
    nothing; vectors of different lengths do not link. Repeated rows link with each other. Other
    columns are ignored; an empty table gives an empty result.
    """
    checkpoint_dir(embeddings.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x.cast("double")) == float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(~bad, F.lit(False)) \
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(usable, F.lit(False)).alias("usable"))
    digest = [F.xxhash64(F.lit(seed), "label", "embedding").alias(f"digest{seed}")
              for seed in (1, 2)]
    rows = rows.withColumns({f"digest{i + 1}": d for i, d in enumerate(digest)})
    classes = rows.filter("usable").groupBy("digest1", "digest2").agg(
        F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding")).checkpoint()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            values, ends = batch.column("embedding").flatten().to_numpy(), np.cumsum(sizes)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                vectors = values[(ends[at] - size)[:, None] + np.arange(size)]
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                keys = lattice_cells(vectors, tables, probes, width)
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [part.column("class_id"), part.column("copies"), part.column("label"),
                     pa.array([v.tobytes() for v in vectors], pa.binary()),
                     pa.array([np.unique(k) for k in keys], pa.list_(pa.int64()))],
                    names=["class_id", "copies", "label", "vector", "keys"])

    hashed = classes.select("class_id", "copies", F.xxhash64("label").alias("label"),
                            "embedding").mapInArrow(
        cells, "class_id long, copies long, label long, vector binary, keys array<long>")
    hashed = stored(hashed, "lattice-cells")
    spots = hashed.select("class_id", "label", F.explode("keys").alias("key")).select(
        "class_id", "key", F.xxhash64("label", "key").alias("spot"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            ids, copies = (batch.column(c).to_numpy() for c in ("class_id", "copies"))
            raw, key = batch.column("vector").to_pylist(), batch.column("key").to_numpy()
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            flat, begin = np.frombuffer(b"".join(raw)), (np.cumsum(lengths) - lengths) // 8
            keys = batch.column("keys").to_pylist()
            width_of = max(map(len, keys))
            padded = np.array([k + [k[0]] * (width_of - len(k)) for k in keys])
            counts, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for i, j in pairs(batch, max(1, COMPARED // max(1, int(lengths.max()) // 8))):
                cosines = np.zeros(len(i))
                for size in np.unique(lengths[i]):
                    at = np.flatnonzero((lengths[i] == size) & (lengths[j] == size))
                    step = np.arange(size // 8)
                    cosines[at] = np.einsum("ij,ij->i", flat[begin[i[at]][:, None] + step],
                                            flat[begin[j[at]][:, None] + step])
                near = cosines >= cosine
                i, j = i[near], j[near]
                # Two vectors may meet in several cells; the smallest common one counts them.
                shared = (padded[i][:, :, None] == padded[j][:, None, :]).any(2)
                first = ~(shared & (padded[i] < key[i][:, None])).any(1)
                i, j = i[first], j[first]
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                labels = join_labels(labels, i, j)
            linked = counts > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(a[linked]) for a in (ids, counts, ids[labels])],
                names=["src", "n_links", "dst"])

    found = gather(deal(spots, "spot", "class_id", CELL_ROWS).join(hashed, "class_id")) \
        .mapInArrow(links, "src long, n_links long, dst long").checkpoint()
    counts = found.groupBy(F.col("src").alias("class_id")).agg(F.sum("n_links").alias("between"))
    parts = connected_components(found.select("src", "dst")).withColumnRenamed("node", "class_id")
    known = classes.select("digest1", "digest2", "class_id", "copies") \
        .join(counts, "class_id", "left").join(parts, "class_id", "left") \
        .withColumn("usable", F.lit(True)).checkpoint()
    found_id = F.coalesce("component", "class_id", "vec_id")
    return rows.drop("embedding", "label").join(known, ["digest1", "digest2", "usable"], "left") \
        .select("vec_id",
                F.coalesce(F.col("copies") - 1 + F.coalesce("between", F.lit(0)), F.lit(0))
                .alias("n_links"), found_id.alias("component_id"),
                F.coalesce(F.col("vec_id") == found_id, F.lit(False)).alias("kept"))
