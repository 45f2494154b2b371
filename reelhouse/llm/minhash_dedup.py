"""Near-duplicate texts by MinHash with sequential Bayesian verification.

A text is the set of its distinct five-word shingles. Texts with equal sets are one class and are
compared once. Classes that agree in a band of their MinHash signatures are candidates; their
signatures are compared batch by batch, and a pair is dropped as soon as the posterior probability
that it is similar enough falls below the chosen miss probability. What remains connects the
classes to clusters, and within a cluster the pairs are confirmed on their full shingle sets, the
likeliest first; pairs that confirmed links already connect need no check of their own.

With the default bands a pair at the threshold of 0.85 fails to be a candidate in one of about
100,000 cases; more similar pairs fail less often.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.grouping import deal, gather, join_labels, matrix, pairs, whole_cells
from reelhouse.llm.textbatch import hash_runs, lower_ascii, mix, slices, spread, utf8, words
from reelhouse.operators.graph import connected_components
from reelhouse.session import stored

WORDS = 5
BANDS, ROWS = 24, 6
BATCH = 24
MISS = 1e-5
BUCKET_ROWS, CLUSTER_ROWS = 2000, 500
PAIRS, COMPARED = 16_000, 250_000  # pairs, and shingles of pairs, compared at once in a task

_RANDOM = np.random.default_rng(144)
_FACTORS = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_PLACES = _RANDOM.integers(0, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.

    Words are what ASCII white space separates, with A-Z in lower case. A text of fewer words than
    a shingle has is one shingle; a null text or one without words has none.
    """
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets)
    hashes = hash_runs(data, starts, ends)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        size = min(WORDS, end - begin)
        if not size:
            yield hashes[:0]
            continue
        sums = np.full(end - begin - size + 1, size, np.uint64)
        for place in range(size):
            sums += hashes[begin + place:end - size + 1 + place] * _PLACES[place]
        yield np.unique(mix(sums))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at:at + 512] * _FACTORS + _SHIFTS).min(1), out=least)
    return least


@functools.cache
def fewest_matches(threshold: float, compared: int) -> int:
    """The fewest equal values among ``compared`` that keep a pair in the race.

    With a uniform prior, the posterior probability of a similarity of at least ``threshold``
    after m matches of n is P(Binomial(n + 1, threshold) <= m).
    """
    total, n = 0.0, compared + 1
    for matches in range(n):
        total += math.comb(n, matches) * threshold**matches * (1 - threshold)**(n - matches)
        if total >= MISS:
            return matches
    return compared


def likely_pairs(signatures: np.ndarray, i: np.ndarray, j: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that every batch of signature values keeps, and their numbers of matches."""
    matches = np.zeros(len(i), np.int64)
    for at in range(0, signatures.shape[1], BATCH):
        part = np.ascontiguousarray(signatures[:, at:at + BATCH])
        for first in range(0, len(i), PAIRS):
            now = slice(first, first + PAIRS)
            matches[now] += np.count_nonzero(part[i[now]] == part[j[now]], axis=1)
        keep = matches >= fewest_matches(threshold, min(at + BATCH, signatures.shape[1]))
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j, matches


def _common(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, i: np.ndarray,
            j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets i and j; codes ascend over all sets."""
    base = len(codes)
    wanted = codes[spread(starts[i], sizes[i])] % base + np.repeat(j * base, sizes[i])
    found = codes[np.minimum(np.searchsorted(codes, wanted), base - 1)] == wanted
    return np.add.reduceat(found, np.cumsum(sizes[i]) - sizes[i], dtype=np.int64)


def _confirm(sets: list[np.ndarray], labels: np.ndarray, i: np.ndarray, j: np.ndarray,
             percent: int) -> np.ndarray:
    """Joins the labels of sets that are similar enough, testing the given pairs in their order
    unless they are connected by then."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    distinct, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    del distinct
    codes = ranks + np.repeat(np.arange(len(sets)), sizes) * len(ranks)
    starts, step = np.cumsum(sizes) - sizes, 4 * len(sets)
    while len(i):
        room = max(1, int(np.searchsorted(np.cumsum(sizes[i[:step]]), COMPARED)))
        now_i, now_j = i[:min(step, room)], j[:min(step, room)]
        common = _common(codes, starts, sizes, now_i, now_j)
        linked = 100 * common >= percent * (sizes[now_i] + sizes[now_j] - common)
        labels = join_labels(labels, now_i[linked], now_j[linked])
        i, j = i[len(now_i):], j[len(now_j):]
        apart = labels[i] != labels[j]
        i, j, step = i[apart], j[apart], 2 * step
    return labels


def near_texts(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of ``documents`` (doc_id, text) linked by a shingle similarity of ``percent``.

    Returns per row: doc_id, n_shingles (size of its set), component_id (the smallest doc_id
    reachable by links) and kept (whether that is the row itself). A null text, or one without
    words, has no shingles and links with nothing. Repeated rows are copies of each other and keep
    their shared id. Other columns are ignored; an empty table gives an empty result.
    """
    threshold = percent / 100

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows: list[tuple] = []
            for shingles in shingle_sets(batch.column(1)):
                if not len(shingles):
                    rows.append((0, None, None, None, None))
                    continue
                least = signature(shingles)
                bands = np.arange(BANDS, dtype=np.uint64)
                for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
                    bands = mix(bands * np.uint64(31) + row)
                digests = [int(mix(shingles + np.uint64(k)).sum(dtype=np.uint64).view(np.int64))
                           for k in (1, 2)]
                rows.append((len(shingles), *digests, least.astype(np.uint16).tobytes(),
                             bands.view(np.int64)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                names=["doc_id", "n_shingles", "digest1", "digest2", "signature", "bands"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(texts.mapInArrow(sketch, (
        "doc_id long, n_shingles long, digest1 long, digest2 long, signature binary, "
        "bands array<long>")), "sketches")
    digests = ["digest1", "digest2"]
    classes = stored(sketches.filter("n_shingles > 0").groupBy(*digests)
                     .agg(F.min("doc_id").alias("class_id")), "classes")
    firsts = sketches.join(classes.select("class_id", *digests), digests) \
        .filter("doc_id = class_id").dropDuplicates(["doc_id"])
    firsts = stored(firsts.select("class_id", "signature", "bands"), "class-signatures")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches):
            ids = batch.column("class_id").to_numpy()
            signatures = matrix(batch.column("signature"), np.uint16)
            labels = np.arange(len(ids))
            for i, j in pairs(batch):
                labels = join_labels(labels, *likely_pairs(signatures, i, j, threshold)[:2])
            moved = labels != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels][moved])],
                                             names=["src", "dst"])

    bands = firsts.select("class_id", F.explode("bands").alias("band"))
    met = gather(deal(bands, "band", "class_id", BUCKET_ROWS)
                 .join(firsts.select("class_id", "signature"), "class_id"))
    clusters = connected_components(met.select("cell", "block", "class_id", "signature")
                                    .mapInArrow(candidates, "src long, dst long"))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_cells(batches, 1000):
            ids = batch.column("node").to_numpy()
            sets = list(shingle_sets(batch.column("text")))
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            signatures = np.stack([signature(s) for s in sets])
            labels = np.arange(len(ids))
            for i, j in pairs(batch):
                near = 100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i],
                                                                                    sizes[j])
                i, j, matches = likely_pairs(signatures, i[near], j[near], threshold)
                order = np.argsort(-matches, kind="stable")
                labels = _confirm(sets, labels, i[order], j[order], percent)
            moved = labels != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels][moved])],
                                             names=["src", "dst"])

    dealt = deal(clusters, "component", "node", CLUSTER_ROWS).join(
        texts.select(F.col("doc_id").alias("node"), "text"), "node")
    links = gather(dealt.select("cell", "block", "node", "text")) \
        .mapInArrow(confirmed, "src long, dst long")
    components = connected_components(links).withColumnRenamed("node", "class_id")
    found_id = F.coalesce("component", "class_id", "doc_id")
    return sketches.select("doc_id", "n_shingles", *digests).join(classes, digests, "left") \
        .join(components, "class_id", "left") \
        .select("doc_id", "n_shingles", found_id.alias("component_id"),
                F.coalesce(F.col("doc_id") == found_id, F.lit(False)).alias("kept"))
