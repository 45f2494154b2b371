"""Text quality by a vote of the nearest labelled texts in a latent semantic space.

A text is described by its words, weighted by how few texts have them, by how its characters follow
each other (letters as classes, marks as themselves), and by how soon its words come again. A
truncated singular value decomposition of the labelled texts gives the latent space. Their vectors are sent to every task, which compares all of
its documents with all of them in blocks and lets the nearest vote, weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.grouping import matrix
from reelhouse.llm.labelled import held_out, text_rows, training_rows, with_text
from reelhouse.llm.textbatch import CHUNK, hash_runs, lower_ascii, slices, utf8, words

TRAINING_TEXTS = 4000  # bound of the labelled rows that the model holds
DIMENSIONS = 48
NEIGHBOURS = 15
ACCEPTED = 0.3
AT_ONCE = 500  # texts compared with all labelled ones at a time

SHAPES, REPEATS, WORDS = 1024, 12, 1024
TERMS = SHAPES + REPEATS + WORDS
WORD_SHARE = 0.5  # length of the words' part of a description; the other parts have length 1
_CLASSES = np.arange(256, dtype=np.int64)
_CLASSES[97:123] = _CLASSES[128:] = ord("a")
_CLASSES[65:91] = ord("A")
_CLASSES[48:58] = ord("0")


def describe(texts: pa.Array) -> np.ndarray:
    """A row of term weights per text: character shapes, distances between equal words, and how often
    words of each hash occur."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), TERMS), np.float32)
    if not len(data):
        return out
    lengths = np.diff(offsets)
    codes = _CLASSES[data]
    shapes = codes * 31
    shapes[1:] += codes[:-1] * 961
    shapes[:-1] += codes[1:]
    rows = np.repeat(np.arange(len(texts)) * SHAPES, lengths)
    counts = np.bincount(rows + shapes * 2654435761 % 2**32 % SHAPES, minlength=len(texts) * SHAPES)
    shape_part = np.log1p(counts.reshape(len(texts), SHAPES))
    starts, ends, first = words(data, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    hashes = hash_runs(lower_ascii(data), starts, ends)
    counts = np.bincount(text_of * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64),
                         minlength=len(texts) * WORDS)
    out[:, SHAPES + REPEATS:] = np.log1p(counts.reshape(len(texts), WORDS))
    keys = hashes + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    bins = np.zeros(len(keys), np.int64)
    gap = (order[1:] - order[:-1])[same]
    bins[order[1:][same]] = np.minimum(np.log2(gap).astype(np.int64) + 1, REPEATS - 1)
    repeats = np.bincount(text_of * REPEATS + bins, minlength=len(texts) * REPEATS)
    for part, at in ((shape_part, 0), (repeats.reshape(len(texts), REPEATS), SHAPES)):
        norms = np.linalg.norm(part, axis=1, keepdims=True)
        out[:, at:at + part.shape[1]] = part / np.where(norms == 0, 1, norms)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms == 0, 1, norms)


def _weighted(terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Descriptions with their words weighted by ``rarity``, the inverse document frequency."""
    at = SHAPES + REPEATS
    return np.hstack([terms[:, :at], WORD_SHARE * _unit(terms[:, at:] * rarity)])


def _main_axes(rows: np.ndarray) -> np.ndarray:
    """The first right singular vectors of ``rows``, as columns.

    A random subspace, a little wider than needed, is turned towards them step by step; unlike a
    full decomposition this takes no more memory than the rows themselves.
    """
    random = np.random.default_rng(1)
    space = random.normal(size=(rows.shape[1], DIMENSIONS + 12)).astype(np.float32)
    for _ in range(8):
        space = np.linalg.qr(rows.T @ (rows @ space))[0]
    return space @ np.linalg.svd(rows @ space, full_matrices=False)[2][:DIMENSIONS].T


def learn_quality(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, ...]:
    """The latent space and the labelled vectors in it: (rarity, mean, axes, vectors, labels).

    ``labels`` has doc_id and label (0 or 1); at most ``TRAINING_TEXTS`` rows are used.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = [row.tobytes() for row in describe(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)],
                                             names=["terms", "label"])

    known = training_rows(documents, labels, TRAINING_TEXTS) \
        .select("text", F.col("label").cast("double")) \
        .mapInArrow(features, "terms binary, label double").toArrow()
    if not known.num_rows:
        return np.zeros(WORDS), np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0)
    labels = known["label"].to_numpy()
    terms = matrix(known["terms"], np.float32)
    del known
    texts_with = (terms[:, SHAPES + REPEATS:] > 0).sum(0)
    rarity = np.log((1 + len(terms)) / (1 + texts_with)).astype(np.float32)
    terms = _weighted(terms, rarity)
    mean = terms.mean(0)
    terms -= mean
    axes = _main_axes(terms)
    return rarity, mean, axes, _unit(terms @ axes), labels


def score_quality(documents: DataFrame, model: tuple[np.ndarray, ...],
                  with_rows: bool = False) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from 0.3) for each row,
    and ``row``, the whole input row, if ``with_rows`` is true.

    A null text, or one without words, scores 0. Without any labelled row to learn from, other
    texts score 0.5. Repeated rows score alike; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, mean, axes, known, labels = shared.value
        for batch in (part for whole in batches
                      for part in slices(with_text(whole), CHUNK // 2, AT_ONCE)):
            terms = describe(batch.column(1))
            scores = np.full(len(terms), 0.5)
            if len(known):
                cosines = _unit((_weighted(terms, rarity) - mean) @ axes).astype(np.float32) @ known.T
                nearest = np.argpartition(-cosines, min(NEIGHBOURS, len(known)) - 1,
                                          axis=1)[:, :NEIGHBOURS]
                weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6)
                scores = (weights * labels[nearest]).sum(1) / weights.sum(1)
            scores = np.where(terms[:, SHAPES:SHAPES + REPEATS].any(1), np.clip(scores, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              *batch.columns[2:]],
                                             names=["doc_id", "score", *batch.schema.names[2:]])

    texts, row = text_rows(documents, with_rows)
    scored = texts.mapInArrow(score, f"doc_id long, score double{row}")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
                         *scored.columns[2:])
