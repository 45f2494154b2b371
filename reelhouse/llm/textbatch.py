"""Whole-batch text helpers for Arrow tasks.

A batch of texts is one UTF-8 buffer with offsets. Cutting it into words and hashing them is done
with a few NumPy passes over that buffer, so no Python object is made per word. Work memory is
bounded by ``CHUNK`` bytes of text at a time, whatever the length of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True
MARKS = np.zeros(256, bool)
MARKS[33:127] = True
MARKS[48:58] = MARKS[39] = False
MARKS &= ~LETTERS

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and the n + 1 offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers() -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for one chunk."""
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(CHUNK + 1, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run ``data[start:end]``; runs ascend and do not overlap."""
    powers, inverse = _powers()
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        if ends[first] - base > CHUNK:
            digest = hashlib.blake2b(data[base:ends[first]].tobytes(), digest_size=8).digest()
            out[first] = int.from_bytes(digest, "little")
            first += 1
            continue
        size = int(ends[last - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:base + size]] * powers[:size], out=sums[1:])
        begin = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[begin]) * inverse[begin]
        first = last
    return mix(out)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs without ASCII white space, and the first word of each
    text (n + 1 positions); words never reach over the end of a text."""
    solid = ~SPACES[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, solid
    begins = solid & ~before[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    after = ~before[1:]
    closes = np.empty(len(data), bool)
    if len(data):
        closes[:-1], closes[-1] = after[1:], True
        closes[inner - 1] = True
    closes &= solid
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def units(data: np.ndarray, offsets: np.ndarray,
          at_marks: bool = False, spaces: np.ndarray = SPACES,
          unbroken: Sequence[bytes] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before each run of white space (the bytes in ``spaces``), and with ``at_marks``
    also between an ASCII letter and an ASCII punctuation mark other than ``'``; never inside the
    strings ``unbroken``.

    Byte-level and metaspace tokenizers never build a token over such a cut, so units can be
    encoded one by one. A run of ASCII white space that follows other Unicode white space stays
    with it, as tokenizers treat the two as one run. Returns starts, ends and the first unit of
    each text (n + 1 positions).
    """
    space = spaces[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    at = np.flatnonzero(begins)
    at = at[at >= 3]
    last, middle = data[at - 1], data[at - 2]
    wide = (last >= 128) & ((middle == 0xC2) | np.isin(middle, (0x80, 0x81, 0x9A)))
    begins[at[wide]] = False
    begins[:3] = False
    if at_marks:
        begins[1:] |= MARKS[data[1:]] & LETTERS[data[:-1]]
    raw = data.tobytes() if unbroken else b""
    for string in unbroken:
        found = raw.find(string)
        while found >= 0:
            begins[found + 1:found + len(string)] = False
            found = raw.find(string, found + len(string))
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def slices(batch: pa.RecordBatch, most: int = 2 * CHUNK,
           rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most ``rows`` rows and ``most`` bytes in its column ``text``, or one
    row, which bounds the memory that work on a part takes."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < batch.num_rows:
        room = ends[first] - sizes[first] + most
        last = max(first + 1, min(first + rows, int(np.searchsorted(ends, room, "right"))))
        yield batch.slice(first, last - first)
        first = last
