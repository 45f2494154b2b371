"""Token ids of a corpus as directly addressable codes.

Documents are encoded in ascending id order and their token ids stored in segments. A segment
splits each id into 8-bit chunks: level 0 holds the low chunk of every id, level 1 the next chunk
of those ids that have one, and so on. A bitmap per level says which ids continue, and a rank
directory (one running count per 512 bits) leads from a position in one level to the next, so any
single token is read with a few byte look-ups and no block is decoded.

Segments are rows of a Parquet table: Spark's writer commits a task's files as a whole, so lost
executors leave no partial file, and any store that Spark writes to can hold them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.textbatch import slices, utf8
from reelhouse.llm.unit_encoding import byte_level_encoder, document_ids, single_threaded

RANK_BITS = 512
SEGMENT_TOKENS = 1_000_000

SEGMENT_SCHEMA = ("part int, first_token long, n_tokens long, doc_ids array<long>, "
                  "doc_tokens array<long>, codes binary")


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable code of unsigned 32-bit ids.

    Layout, little-endian: the number of levels (u32); then per level the number of chunks (u64),
    the chunks, the continuation bitmap and the rank directory (u32 each).
    """
    rest, levels = ids.astype("<u4"), []
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        per_block = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64) \
            if len(more) else np.empty(0, np.int64)
        ranks = (np.cumsum(per_block) - per_block).astype("<u4")
        levels.append(b"".join([struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(),
                                bitmap.tobytes(), ranks.tobytes()]))
        rest = rest[more] >> np.uint32(8)
    return struct.pack("<I", len(levels)) + b"".join(levels)


def _levels(codes: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Number of chunks, and where chunks, bitmap and ranks begin, for each level."""
    at = 4
    for _ in range(struct.unpack_from("<I", codes)[0]):
        n = struct.unpack_from("<Q", codes, at)[0]
        bitmap = at + 8 + n
        ranks = bitmap + (n + 7) // 8
        yield n, at + 8, bitmap, ranks
        at = ranks + 4 * ((n + RANK_BITS - 1) // RANK_BITS)


def token_at(codes: bytes, position: int) -> int:
    """The id at ``position``, read without decoding any other."""
    value = 0
    for level, (n, chunks, bitmap, ranks) in enumerate(_levels(codes)):
        if not 0 <= position < n:
            raise IndexError(position)
        value |= codes[chunks + position] << (8 * level)
        if not codes[bitmap + position // 8] >> (position % 8) & 1:
            break
        block = position // RANK_BITS
        before = codes[bitmap + block * RANK_BITS // 8:bitmap + position // 8]
        last = codes[bitmap + position // 8] & ((1 << position % 8) - 1)
        position = struct.unpack_from("<I", codes, ranks + 4 * block)[0] \
            + int.from_bytes(before, "little").bit_count() + last.bit_count()
    return value


def unpack(codes: bytes) -> np.ndarray:
    """All ids of a code, as unsigned 32-bit integers."""
    ids, at = np.empty(0, "<u4"), None
    for level, (n, chunks, bitmap, _) in enumerate(_levels(codes)):
        part = np.frombuffer(codes, np.uint8, n, chunks).astype("<u4")
        if at is None:
            ids, at = part, np.arange(n)
        else:
            ids[at] |= part << np.uint32(8 * level)
        more = np.unpackbits(np.frombuffer(codes, np.uint8, (n + 7) // 8, bitmap), count=n,
                             bitorder="little")
        at = at[more.astype(bool)]
    return ids


def write_token_codes(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      special_tokens: bool = True) -> None:
    """Encode ``documents`` (doc_id, text) in ascending doc_id order and write the segments.

    Every text is encoded whole, without special tokens around it, and followed by ``end_id``; a
    null text is empty. A text that spells out a special token holds that token, or ordinary text
    if ``special_tokens`` is false. Documents with equal ids stay next to each other in no fixed order; a null id sorts
    first. An empty table gives no segment. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_threaded()
        encoder = byte_level_encoder(definition.value, special_tokens)
        part, first = TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            nonlocal first, held
            docs = [doc for row in held for doc in row[0]]
            counts = np.concatenate([row[1] for row in held])
            codes = pack(np.concatenate([row[2] for row in held]))
            out = pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([int(counts.sum())], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())),
                 pa.array([counts], pa.list_(pa.int64())), pa.array([codes], pa.binary())],
                names=["part", "first_token", "n_tokens", "doc_ids", "doc_tokens", "codes"])
            first += int(counts.sum())
            held = []
            return out

        for batch in (part for whole in batches for part in slices(whole)):
            ids, at = document_ids(encoder, *utf8(batch.column(1)))
            ids, counts = np.insert(ids, at[1:], end_id), np.diff(at) + 1
            ends, docs, begin = np.cumsum(counts), batch.column(0).to_pylist(), 0
            while begin < len(docs):
                room = SEGMENT_TOKENS - sum(len(row[2]) for row in held)
                base = ends[begin] - counts[begin]
                end = max(begin + (not held), int(np.searchsorted(ends, base + room, "right")))
                if end > begin:
                    held.append((docs[begin:end], counts[begin:end], ids[base:ends[end - 1]]))
                if end < len(docs):
                    yield segment()
                begin = end
        if held:
            yield segment()

    ordered = documents.select(F.col("doc_id").cast("long"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_codes(spark: SparkSession, path: str) -> DataFrame:
    """Per document of written segments: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it in the corpus; ``ids_crc32`` is the
    unsigned CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(unpack(row["codes"]).tobytes())
                counts = np.asarray(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                spans = zip((4 * (ends - counts)).tolist(), (4 * ends).tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["start"] + ends - counts), pa.array(counts),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per writing task, so the table of starts has a size that does not follow the text.
    located = segments.join(F.broadcast(before), "part").select(
        (F.col("part_start") + F.col("first_token")).alias("start"), "doc_ids", "doc_tokens",
        "codes")
    return located.mapInArrow(documents,
                              "doc_id long, start long, n_tokens long, ids_crc32 long")
