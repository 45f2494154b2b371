"""Token counts that follow edits without encoding a whole document again.

A document is cut into units that no token crosses (white space led words). Consecutive units form
the leaves of a segment tree, which holds the characters and the tokens below each node. An edit
descends the tree to the leaves it touches, encodes only those leaves and one more on either side,
and updates the sums on the paths to the root.

A tree is two arrays of 2 * leaves numbers, the leaves being a power of two: node 1 is the root,
node k has the children 2k and 2k + 1.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.textbatch import slices, units, utf8
from reelhouse.llm.unit_encoding import UnitEncoder, byte_level_encoder, single_threaded

LEAF_UNITS = 64
EDITS = "array<struct<start:int,end:int,replacement:string>>"

# The part before the @ of an address has at most 64 characters.
CONTACT = r"[\w.+-]{1,64}@[\w-]+\.[\w.-]+|\+\d[\d ()-]{7,}\d"


def _tree(leaves: np.ndarray) -> np.ndarray:
    """Sums of a power of two leaves."""
    sums = np.concatenate([np.zeros_like(leaves), leaves])
    for node in range(len(leaves) - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _unit_sizes(encoder: UnitEncoder, texts: pa.Array) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters and tokens of each unit, and the first unit of each text."""
    data, offsets = utf8(texts)
    starts, ends, first = units(data, offsets)
    tokens = [sizes for sizes, _ in encoder.encode(data, starts, ends)]
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return (letters[ends] - letters[starts],
            np.concatenate(tokens) if tokens else np.empty(0, np.int64), first)


def _leaves(sizes: np.ndarray, count: int, per_leaf: int) -> np.ndarray:
    """Sums over ``per_leaf`` units each, filled up with empty leaves to ``count``."""
    out = np.zeros(count, np.int64)
    if len(sizes):
        sums = np.add.reduceat(sizes, np.arange(0, len(sizes), per_leaf))
        out[:len(sums)] = sums
    return out


def _find(letters: np.ndarray, position: int) -> int:
    """The leaf that holds the character at ``position`` (the last filled one at the end)."""
    node, count = 1, len(letters) // 2
    position = min(position, int(letters[1]) - 1)
    while node < count:
        node *= 2
        if position >= letters[node]:
            position -= letters[node]
            node += 1
    return node - count


def _regions(letters: np.ndarray, edits: list[dict],
             length: int) -> Iterator[tuple[int, int, list[tuple[int, int, str]]]]:
    """The first and last leaf of each region to encode again, and its edits in text order.

    A region reaches one filled leaf beyond its edits; regions that would overlap are one.
    """
    leaves, held = len(letters) // 2, None
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"])):
        start = min(max(edit["start"], 0), length)
        end = min(max(edit["end"], start), length)
        first = max(0, _find(letters, start) - 1) if length else 0
        last = min(leaves - 1, _find(letters, end) + 1) if length else 0
        while first and not letters[leaves + first]:
            first -= 1
        while last < leaves - 1 and not letters[leaves + last]:
            last += 1
        change = (start, end, edit["replacement"] or "")
        if held and first <= held[1]:
            held[2].append(change)
            held = (held[0], max(last, held[1]), held[2])
            continue
        if held:
            yield held
        held = (first, last, [change])
    if held:
        yield held


def _apply(count_units: Callable[[str], tuple[np.ndarray, np.ndarray]], text: str,
           letters: np.ndarray, tokens: np.ndarray,
           edits: list[dict]) -> tuple[str, int]:
    """Apply edits region by region, changing both trees in place.

    Returns the new text, which is put together once, and the number of characters encoded for it.
    """
    encoded, leaves = 0, len(letters) // 2
    bounds = np.append(0, np.cumsum(letters[leaves:])).tolist()
    pieces, done = [], 0
    for first, last, changes in list(_regions(letters, edits, len(text))):
        at, parts = bounds[first], []
        pieces.append(text[done:at])
        for start, end, replacement in changes:
            parts += [text[at:start], replacement]
            at = max(at, end)
        done = bounds[last + 1]
        region = "".join([*parts, text[at:done]])
        pieces.append(region)
        encoded += len(region)
        unit_letters, unit_tokens = count_units(region)
        touched = last - first + 1
        per_leaf = max(1, -(-len(unit_letters) // touched))
        for tree, sizes in ((letters, unit_letters), (tokens, unit_tokens)):
            tree[leaves + first:leaves + last + 1] = _leaves(sizes, touched, per_leaf)
            low, high = leaves + first, leaves + last
            while low > 1:
                low, high = low // 2, high // 2
                tree[low:high + 1] = tree[2 * low:2 * high + 2].reshape(-1, 2).sum(1)
    return "".join([*pieces, text[done:]]), encoded


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, text and the text's trees ``letters`` and ``tokens``; ``tokens[1]`` is the count.

    A null or empty text has one empty leaf. Repeated rows are each counted, an empty table gives
    an empty result, other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_threaded()
        encoder = byte_level_encoder(definition.value)
        for batch in (part for whole in batches for part in slices(whole)):
            letters, tokens, first = _unit_sizes(encoder, batch.column(1))
            trees: tuple[list, list] = ([], [])
            for begin, end in zip(first[:-1], first[1:], strict=True):
                used = max(1, -(-int(end - begin) // LEAF_UNITS))
                count = 1 << (used - 1).bit_length()
                for sizes, out in zip((letters, tokens), trees, strict=True):
                    out.append(_tree(_leaves(sizes[begin:end], count, LEAF_UNITS)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(t, pa.list_(pa.int64())) for t in trees)],
                names=["doc_id", "text", "letters", "tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build, "doc_id long, text string, letters array<long>, tokens array<long>")


def recount_edited(counted: DataFrame, edits: Column | Callable[[str], list[dict]],
                   tokenizer_file: str) -> DataFrame:
    """Applies ``edits`` to the rows of ``count_tokens`` and brings their counts up to date.

    ``edits`` is an array of (start, end, replacement), in characters of the old text, that do not
    overlap, or a function that finds them in a text; positions past the end count as the end. Rows without edits keep their trees. Returns
    the columns of ``counted`` for the new texts, with tokens_before (the count of the old text),
    n_edits and encoded_letters, the characters that had to be encoded.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = counted.sparkSession.sparkContext.broadcast(file.read())

    find = None if isinstance(edits, Column) else edits

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_threaded()
        encoder = byte_level_encoder(definition.value)

        def count_units(text: str) -> tuple[np.ndarray, np.ndarray]:
            return _unit_sizes(encoder, pa.array([text]))[:2]

        for batch in (part for whole in batches for part in slices(whole)):
            before = pc.list_element(batch.column("tokens"), 1)
            texts, encoded = batch.column("text"), np.zeros(batch.num_rows, np.int64)
            changes = [find(text or "") for text in texts.to_pylist()] if find \
                else batch.column("edits").to_pylist()
            n_edits = np.fromiter(map(len, changes), np.int32, len(changes))
            trees = [batch.column("letters"), batch.column("tokens")]
            edited = np.flatnonzero(n_edits)
            if len(edited):
                texts = texts.to_pylist()
                trees = [list(np.split(tree.flatten().to_numpy(), np.cumsum(
                    pc.list_value_length(tree).to_numpy())[:-1])) for tree in trees]
                for row in edited:
                    letters, tokens = (tree[row].copy() for tree in trees)
                    texts[row], encoded[row] = _apply(count_units, texts[row] or "", letters,
                                                      tokens, changes[row])
                    trees[0][row], trees[1][row] = letters, tokens
                texts = pa.array(texts, pa.string())
                trees = [pa.array(tree, pa.list_(pa.int64())) for tree in trees]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), texts, *trees, before, pa.array(n_edits), pa.array(encoded)],
                names=["doc_id", "text", "letters", "tokens", "tokens_before", "n_edits",
                       "encoded_letters"])

    rows = counted.select("doc_id", "text", "letters", "tokens")
    if not find:
        known = F.coalesce(edits.cast(EDITS), F.array().cast(EDITS))
        rows = counted.select(*rows.columns, known.alias("edits"))
    schema = ("doc_id long, text string, letters array<long>, tokens array<long>, "
              "tokens_before long, n_edits int, encoded_letters long")
    return rows.mapInArrow(update, schema)


def contact_edits(text: str) -> list[dict]:
    """The edits that replace e-mail addresses and international phone numbers in ``text``."""
    return [{"start": found.start(), "end": found.end(), "replacement": "[contact]"}
            for found in re.finditer(CONTACT, text, re.ASCII)]
