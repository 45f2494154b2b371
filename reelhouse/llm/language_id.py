"""Language identification with spans, for texts in one or several languages.

Each word is scored for every language by its byte trigrams; languages that do not use the word's
script are ruled out. The Viterbi algorithm then finds the labels of all words of a text with the
highest total, where each change of language costs a penalty, so that single odd words do not
break a span.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.labelled import held_out, text_rows, training_rows_of_each, with_text
from reelhouse.llm.textbatch import CHUNK, LETTERS, SPACES, lower_ascii, slices, utf8, words

TRAINING_TEXTS = 4000  # about the most labelled rows of a language that are counted
BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
WRONG_SCRIPT = 30.0
UNKNOWN = "und"

# First code point of each block of scripts from there on, and a name for it.
SCRIPTS = ((0x00, "none"), (0xC0, "latin"), (0x370, "greek"), (0x400, "cyrillic"),
           (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"), (0x900, "indic"),
           (0xE00, "thai"), (0xE80, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
           (0x2000, "none"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"),
           (0xD7B0, "other"))
_NAMES = sorted({name for _, name in SCRIPTS} - {"none"})

# How many scores of a word's bytes, or of words, for all languages a task holds at once.
SCORES = 4 << 20


class Languages(NamedTuple):
    """What is learned: names, trigram scores by bucket, and which scripts each one uses."""

    names: list[str]
    scores: np.ndarray
    uses: np.ndarray


@functools.lru_cache
def _scripts() -> np.ndarray:
    """The script of each code point up to U+FFFF, from 1; 0 for what is no letter."""
    first = np.array([first for first, _ in SCRIPTS])
    script = np.array([0 if name == "none" else 1 + _NAMES.index(name) for _, name in SCRIPTS])
    points = np.arange(1 << 16)
    letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letter, script[np.searchsorted(first, points, "right") - 1], 0)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for each byte with its neighbours; white space is one character."""
    codes = np.where(SPACES[data], np.uint8(32), lower_ascii(data)).astype(np.uint32)
    mixed = codes * np.uint32(65537)
    mixed[1:] += codes[:-1] * np.uint32(257 * 40503)
    mixed[:-1] += codes[1:] * np.uint32(7919 * 31)
    return (mixed * np.uint32(2654435761)) >> np.uint32(17)


def _word_scripts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The script of each word, 0 if it has none; other scripts go before ASCII letters."""
    scripts = np.where(LETTERS[data], np.uint8(1 + _NAMES.index("latin")), np.uint8(0))
    padded = np.append(data, [0, 0]).astype(np.int64)
    for low, high, size in ((0xC2, 0xE0, 2), (0xE0, 0xF0, 3)):
        at = np.flatnonzero((data >= low) & (data < high))
        point = (padded[at] & (0x3F >> (size - 1))) << 6 | padded[at + 1] & 0x3F
        if size == 3:
            point = point << 6 | padded[at + 2] & 0x3F
        scripts[at] = _scripts()[point]
    return np.maximum.reduceat(scripts, starts) if len(starts) else scripts[:0]


def learn_languages(documents: DataFrame, labels: DataFrame) -> Languages:
    """Counts trigrams and scripts by language in about ``TRAINING_TEXTS`` labelled texts of each.

    ``labels`` has doc_id and label, the language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts, names = batch.column(0), batch.column(1).to_pylist()
            for name in set(names):
                data, offsets = utf8(texts.filter(pa.array([n == name for n in names])))
                starts, ends, _ = words(data, offsets)
                inside = _trigrams(data)[~SPACES[data]] if len(data) else np.empty(0, np.int64)
                scripts = _word_scripts(data, starts, ends)
                counts = np.concatenate([np.bincount(inside, minlength=BUCKETS),
                                         np.bincount(scripts, minlength=1 + len(_NAMES))])
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used),
                     pa.array(counts[used])], names=["label", "bucket", "n"])

    rows = training_rows_of_each(documents, labels, TRAINING_TEXTS).select("text", "label") \
        .mapInArrow(count, "label string, bucket long, n long") \
        .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows["label"].to_pylist()))
    counts = np.zeros((BUCKETS + 1 + len(_NAMES), len(names)))
    languages = np.array([names.index(n) for n in rows["label"].to_pylist()], np.int64)
    counts[rows["bucket"].to_numpy(), languages] = rows["n"].to_numpy()
    trigrams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    scores = np.log(trigrams / trigrams.sum(0)) if names else trigrams
    if names:
        scores -= scores.max(1, keepdims=True)
    uses = scripts >= 0.01 * scripts.sum(0)
    uses[0] = True
    return Languages(names, scores.astype(np.float32), uses | ~uses.any(1, keepdims=True))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word; ``first`` has the first word of each text, and the end.

    All texts advance together, the longest first, so the steps are as many as its words.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    totals = np.zeros((len(sizes), scores.shape[1]), np.float32)
    came_from = np.zeros(scores.shape, np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    for step, n in enumerate(active):
        at, now = begin[:n] + step, totals[:n]
        best = now.argmax(1)
        changed = now[np.arange(n), best][:, None] - penalty
        came_from[at] = np.where(changed > now, best[:, None].astype(np.uint16), own)
        totals[:n] = np.maximum(now, changed) + scores[at]
    labels, state = np.zeros(len(scores), np.int64), totals.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        at = begin[:active[step]] + step
        labels[at] = state[:len(at)]
        state[:len(at)] = came_from[at, state[:len(at)]]
    return labels


def identify_languages(documents: DataFrame, model: Languages,
                       with_rows: bool = False) -> DataFrame:
    """The language of every row (doc_id, text), and the spans that make it up.

    Returns doc_id, held_out, lang_pred, score (the share of the text's word characters in that
    language) and spans, an array of (start, end, lang) in characters; with ``with_rows`` also
    ``row``, the whole input row. A text that is null or has no letter (digits and marks of any
    script are none) is "und", with score 0 and no spans, as is every text if no language was
    learned.
    Ties go to the alphabetically first language. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table, uses = shared.value
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                   ("lang", pa.string())]))
        # Words have six bytes or so, and several numbers are kept for each word and language.
        most = min(CHUNK, SCORES // max(1, len(names)))
        step = max(1, most // 8)
        for batch in (part for whole in batches for part in slices(with_text(whole), most)):
            data, offsets = utf8(batch.column(1))
            starts, ends, first = words(data, offsets)
            scripts = _word_scripts(data, starts, ends)
            scores = np.zeros((len(starts), max(1, len(names))), np.float32)
            for at in range(0, len(starts), step) if names else ():
                low, high = starts[at], ends[min(at + step, len(starts)) - 1]
                part = table[_trigrams(data[low:high])]
                part[SPACES[data[low:high]]] = 0
                scores[at:at + step] = np.add.reduceat(part, starts[at:at + step] - low)
            if names:
                scores -= WRONG_SCRIPT * ~uses[scripts]
            labels = viterbi(scores, first, SWITCH_PENALTY)
            seen = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            lengths = seen[ends] - seen[starts]
            lettered = np.append(0, np.cumsum(scripts > 0))[first]
            new = np.ones(len(labels), bool)
            new[1:] = labels[1:] != labels[:-1]
            new[first[:-1][np.diff(first) > 0]] = True
            begins = np.flatnonzero(new)
            stops = np.append(begins[1:], len(labels))
            span_of = np.searchsorted(begins, first)
            rows: list[tuple] = []
            for k in range(batch.num_rows):
                if not names or (lettered[k] == lettered[k + 1] and not any(
                        map(str.isalpha, batch.column(1)[k].as_py() or ""))):
                    rows.append((UNKNOWN, 0.0, []))
                    continue
                a, b = first[k], first[k + 1]
                share = np.bincount(labels[a:b], lengths[a:b], len(names))
                base, spans = seen[offsets[k]], range(span_of[k], span_of[k + 1])
                rows.append((names[int(share.argmax())], float(share.max() / share.sum()), [
                    {"start": int(seen[starts[begins[s]]] - base),
                     "end": int(seen[ends[stops[s] - 1]] - base),
                     "lang": names[labels[begins[s]]]} for s in spans]))
            columns = zip(*rows, strict=True) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, (pa.string(), pa.float64(), kind)),
                 *batch.columns[2:]],
                names=["doc_id", "lang_pred", "score", "spans", *batch.schema.names[2:]])

    texts, row = text_rows(documents, with_rows)
    found = texts.mapInArrow(identify, "doc_id long, lang_pred string, score double, spans "
                             f"array<struct<start:int,end:int,lang:string>>{row}")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        "score", *found.columns[3:])
