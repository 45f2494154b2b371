"""Encode texts through their distinct units, so that each frequent word is tokenized once.

A worker process keeps the codes of the units it has met, up to a fixed number; past that number
it forgets those not met again. The cache only saves work: results do not depend on it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np

from reelhouse.llm.textbatch import hash_runs, spread, units

CACHED_UNITS = 600_000
STEP = 150_000
AT_ONCE = 5_000
RUN = 100


def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[memoryview]:
    raw = memoryview(data)
    return [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


class UnitEncoder:
    """Token ids of byte runs, by an ``encode`` function from a list of texts to lists of ids.

    ``unbroken`` are the strings that it takes for one token each. ``id_bytes``, for a byte-level
    tokenizer, has the number of bytes that each id stands for: new units are then encoded many to
    a text, which takes about half the time of a text for each.
    """

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]],
                 unbroken: Sequence[bytes] = (), id_bytes: np.ndarray | None = None) -> None:
        self._encode = encode
        self.unbroken = unbroken
        self._id_bytes = id_bytes
        self._clear()

    def _clear(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int64)
        self._starts = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)
        self._met_again = np.empty(0, bool)

    def _make_room(self) -> None:
        """Keep only the units met again since they were learned or last kept, if these take at
        most half of the room."""
        kept = np.flatnonzero(self._met_again)
        if len(kept) > CACHED_UNITS // 2:
            self._clear()
            return
        places = np.cumsum(self._met_again) - 1
        still = self._met_again[self._rows]
        self._keys, self._rows = self._keys[still], places[self._rows[still]]
        self._ids, self._sizes = self.ids(kept), self._sizes[kept]
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._met_again = np.zeros(len(kept), bool)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self._keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._rows[at], self._keys[at] == keys

    def _encode_runs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                     at_once: int = AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each byte run has, encoded as a text of its own, and all the ids."""
        texts = [str(run, "utf-8", "replace") for run in _runs(data, starts, ends)]
        sizes, ids = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        for at in range(0, len(texts), at_once):
            codes = self._encode(texts[at:at + at_once])
            sizes.append(np.fromiter(map(len, codes), np.int64, len(codes)))
            ids.append(np.fromiter(chain.from_iterable(codes), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(sizes), np.concatenate(ids)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray,
                    ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each new unit has, and all the ids."""
        if self._id_bytes is not None and len(starts) >= RUN:
            joined = np.frombuffer(b"".join(_runs(data, starts, ends)), np.uint8)
            closes = np.cumsum(ends - starts)
            opens = closes - (ends - starts)
            # A text goes on over a unit's start only where texts are cut into units anyway.
            cuts = np.zeros(len(joined), bool)
            cuts[units(joined, np.array([0, len(joined)]), at_marks=True,
                       unbroken=self.unbroken)[0]] = True
            alone = ~cuts[opens]
            alone[::RUN] = True
            begins = opens[alone]
            _, ids = self._encode_runs(joined, begins, np.append(begins[1:], len(joined)),
                                       AT_ONCE // RUN)
            reached = np.append(0, np.cumsum(self._id_bytes[ids]))
            last = np.searchsorted(reached, closes, "right") - 1
            if last[-1] == len(ids) and (reached[last] == closes).all():
                return np.diff(last, prepend=0), ids
            # Bytes that are no UTF-8, or that the tokenizer changes, have ids of other lengths.
        return self._encode_runs(data, starts, ends)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> None:
        """Encode new units and add them to the cache."""
        sizes, ids = self._encode_new(data, starts, ends)
        first = len(self._ids) + np.cumsum(sizes) - sizes
        rows = len(self._starts) + np.arange(len(keys))
        self._ids = np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, first])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._met_again = np.concatenate([self._met_again, np.zeros(len(keys), bool)])
        at = np.searchsorted(self._keys, keys)
        self._keys, self._rows = np.insert(self._keys, at, keys), np.insert(self._rows, at, rows)

    def encode(self, data: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each ``STEP`` units in order: how many ids each has, and a function's worth of
        cache rows that ``ids`` turns into the ids themselves."""
        for at in range(0, len(starts), STEP):
            begin, end = starts[at:at + STEP], ends[at:at + STEP]
            keys, back = np.unique(hash_runs(data, begin, end), return_inverse=True)
            if len(self._keys) + len(keys) > CACHED_UNITS:
                self._make_room()
            rows, known = self._find(keys)
            self._met_again[rows[known]] = True
            if not known.all():
                places = np.empty(len(keys), np.int64)
                places[back] = np.arange(len(back))
                new = places[~known]
                self._learn(data, keys[~known], begin[new], end[new])
                rows, _ = self._find(keys)
            yield self._sizes[rows][back], rows[back]

    def ids(self, rows: np.ndarray) -> np.ndarray:
        """The ids of units, one after another, by the cache rows that ``encode`` gave last."""
        return self._ids[spread(self._starts[rows], self._sizes[rows])]


def encode_texts(encoder: UnitEncoder, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 first_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch and the n + 1 offsets of its texts in them."""
    sizes, ids = [np.zeros(1, np.int64)], [np.empty(0, np.uint32)]
    for counts, rows in encoder.encode(data, starts, ends):
        sizes.append(counts)
        ids.append(encoder.ids(rows))
    return np.concatenate(ids), np.cumsum(np.concatenate(sizes))[first_units]


def document_ids(encoder: UnitEncoder, data: np.ndarray,
                 offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of texts by a byte-level encoder, and the n + 1 offsets of the texts."""
    return encode_texts(encoder, data, *units(data, offsets, at_marks=True,
                                              unbroken=encoder.unbroken))


@functools.lru_cache(maxsize=1)
def byte_level_encoder(definition: str, special_tokens: bool = False) -> UnitEncoder:
    """A worker's encoder for a byte-level BPE tokenizer given as the text of its JSON file.

    The string of a special token inside a text is that token with ``special_tokens``, as the
    tokenizers library takes it by itself, and ordinary text without.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not special_tokens
    vocabulary, added = tokenizer.get_vocab(), tokenizer.get_added_tokens_decoder()

    def encode(texts: list[str]) -> list[Sequence[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    id_bytes = np.zeros(1 + max(vocabulary.values()), np.int64)
    for token, number in vocabulary.items():
        id_bytes[number] = len(token)  # a letter for each byte
    for number, token in added.items():
        id_bytes[number] = len(token.content.encode())
    return UnitEncoder(encode, [t.content.encode() for t in added.values()
                                if special_tokens or not t.special], id_bytes)


def single_threaded() -> None:
    """Keep the tokenizers library to one thread, as Spark already runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
