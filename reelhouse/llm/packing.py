"""Packing documents into training sequences of several context sizes.

A document is routed to the smallest context size that holds it; full windows are split off longer
ones first. Each size is packed in turn, the longest first: a document opens a window, and the gap
behind it is filled with the largest documents of shorter sizes that fit. Where none fits, one is
cut, so windows are always full. The last tokens of a block fill windows of smaller powers of two.

Sequences of one size are dealt into steps of equally many tokens, and by the cost of their
attention, so that the steps of a training run take about equally long.

Documents are packed in blocks of about ``BLOCK_TOKENS`` tokens as a task meets them: nothing is
shuffled, a lost task is simply run again, and memory does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelhouse.llm.textbatch import slices, utf8
from reelhouse.llm.unit_encoding import byte_level_encoder, document_ids, single_threaded

CONTEXT_SIZES = (1024, 512, 256, 128)
BLOCK_TOKENS = 2_000_000
STEP_TOKENS = 65_536

PIECES = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context_size int, step_id long")


class Piece(NamedTuple):
    """A run of a document's tokens in a sequence."""

    document: int
    start: int
    length: int


class Shelves:
    """Pieces that wait for a window, by length; ``lengths`` has a bit for each length in stock."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[Piece]] = {}
        self.lengths = 0
        self.tokens = 0

    def put(self, piece: Piece) -> None:
        self.pieces.setdefault(piece.length, []).append(piece)
        self.lengths |= 1 << piece.length
        self.tokens += piece.length

    def longest(self, most: int) -> int:
        """The largest length in stock up to ``most``, or 0."""
        return max(0, (self.lengths & ((2 << most) - 1)).bit_length() - 1)

    def take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece


def _fill(shelves: Shelves, size: int) -> list[Piece]:
    """A full window: the largest pieces that fit, then the beginning of one that does not."""
    window, gap = [], size
    while gap:
        fitting = shelves.longest(gap)
        if fitting:
            window.append(shelves.take(fitting))
            gap -= fitting
            continue
        whole = shelves.take(shelves.lengths.bit_length() - 1)
        window.append(whole._replace(length=gap))
        shelves.put(Piece(whole.document, whole.start + gap, whole.length - gap))
        gap = 0
    return window


def pack(lengths: Sequence[int],
         sizes: tuple[int, ...] = CONTEXT_SIZES) -> list[tuple[int, list[Piece]]]:
    """Full windows (size, pieces) that hold all tokens of documents with these ``lengths``.

    ``sizes`` descend and are powers of two.
    """
    windows, shelves, longest = [], Shelves(), sizes[0]
    for document, length in enumerate(lengths):
        whole = length - length % longest
        windows += [(longest, [Piece(document, start, longest)])
                    for start in range(0, whole, longest)]
        if length > whole:
            shelves.put(Piece(document, whole, length - whole))
    for size, shorter in zip(sizes, (*sizes[1:], 0), strict=True):
        while shelves.longest(size) > shorter:
            full = min(size, 1 << (shelves.tokens.bit_length() - 1))
            windows.append((full, _fill(shelves, full)))
    return windows


def deal_steps(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> np.ndarray:
    """The step of each window: windows of one size only, about ``step_tokens`` tokens in each, and
    dealt to and fro in the order of their attention cost (the squares of their pieces)."""
    sizes = np.array([size for size, _ in windows], np.int64)
    costs = np.array([sum(p.length ** 2 for p in pieces) for _, pieces in windows], np.int64)
    steps, first = np.zeros(len(windows), np.int64), 0
    for size in np.unique(sizes)[::-1]:
        at = np.flatnonzero(sizes == size)
        n_steps = -(-len(at) * int(size) // step_tokens)
        turn, place = np.divmod(np.arange(len(at)), n_steps)
        steps[at[np.argsort(-costs[at], kind="stable")]] = first + np.where(
            turn % 2, n_steps - 1 - place, place)
        first += n_steps
    return steps


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 0,
                   sizes: tuple[int, ...] = CONTEXT_SIZES,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Packs the tokens of ``documents`` (doc_id, text), each followed by ``end_id``.

    Returns a row per piece: doc_id, start (the document's tokens before it), ids (little-endian
    unsigned 32-bit integers), doc_tokens (of the whole document, with the end id), sequence_id,
    offset (in the sequence), context_size (the sequence's length) and step_id. No sequence needs
    padding. Sequence and step ids are unique, not gapless, and depend on how the table is split
    into tasks. A null or empty text is only its end id; rows with equal ids are separate
    documents; an empty table gives no rows. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def block(docs: list[pa.Array], counts: np.ndarray, ids: np.ndarray, base: int,
              first_step: int) -> tuple[Iterator[pa.RecordBatch], int, int]:
        windows = pack(counts.tolist(), sizes)
        pieces = [piece for _, window in windows for piece in window]
        document, start, length = np.array(pieces, np.int64).reshape(-1, 3).T
        n_pieces = np.array([len(window) for _, window in windows])
        before = np.cumsum(length) - length
        firsts = np.cumsum(n_pieces) - n_pieces
        steps = deal_steps(windows, step_tokens)
        raw, at = ids.tobytes(), 4 * (np.cumsum(counts) - counts)[document] + 4 * start
        spans = zip(at.tolist(), (at + 4 * length).tolist(), strict=True)
        found = pa.RecordBatch.from_arrays(
            [pa.concat_arrays(docs).take(pa.array(document)), pa.array(start),
             pa.array([raw[a:b] for a, b in spans], pa.binary()), pa.array(counts[document]),
             pa.array(base + np.repeat(np.arange(len(windows)), n_pieces)),
             pa.array(before - np.repeat(before[firsts], n_pieces)),
             pa.array(np.repeat([size for size, _ in windows], n_pieces), pa.int32()),
             pa.array(first_step + np.repeat(steps, n_pieces))],
            names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset",
                   "context_size", "step_id"])
        parts = (found.slice(k, 10_000) for k in range(0, found.num_rows, 10_000))
        return parts, base + len(windows), first_step + int(steps.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_threaded()
        encoder = byte_level_encoder(definition.value, special_tokens=True)
        sequence = step = TaskContext.get().partitionId() << 33
        docs, counts, ids, held = [], [], [], 0
        for batch in (part for whole in batches for part in slices(whole)):
            codes, at = document_ids(encoder, *utf8(batch.column("text")))
            docs.append(batch.column("doc_id"))
            ids.append(np.insert(codes, at[1:], end_id))
            counts.append(np.diff(at) + 1)
            held += len(ids[-1])
            if held >= BLOCK_TOKENS:
                parts, sequence, step = block(docs, np.concatenate(counts), np.concatenate(ids),
                                              sequence, step)
                docs, counts, ids, held = [], [], [], 0
                yield from parts
        if held:
            yield from block(docs, np.concatenate(counts), np.concatenate(ids), sequence, step)[0]

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, PIECES)
