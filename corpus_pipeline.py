"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is written as a table and
read again as the next stage's ``docs``. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import language_id, quality
from reelhouse.llm.decontamination import find_benchmark_items
from reelhouse.llm.minhash_dedup import near_texts
from reelhouse.llm.sentencepiece_codec import round_trips
from reelhouse.session import stored

SURE_OF_LANGUAGE = 0.5
MOST_FILES = 50_000
ROW_BITS = 40  # bits of a row's number that are its place in its file


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the number's column, which ``docs`` does not have.

    Every later read finds the same numbers, whatever executors there are: a row is known by its
    file and its place in it. Other tables than stored ones, and those of very many files, whose
    list would be too long to send to every task, are written with their numbers instead.
    """
    number = "_row"
    while number in docs.columns:
        number += "_"
    try:
        place = docs.select("*", F.col("_metadata.file_path").alias(f"{number}file"),
                            F.col("_metadata.row_index").alias(f"{number}index"))
        files = place.select(f"{number}file").distinct().limit(MOST_FILES + 1).collect()
    except AnalysisException:
        files = []
    if not 0 < len(files) <= MOST_FILES:
        return stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered"), number
    # As an Arrow table: a list of rows would start further Python workers on every executor, which
    # keep their memory.
    first = docs.sparkSession.createDataFrame(pa.table({
        f"{number}file": pa.array(sorted(path for path, in files), pa.string()),
        number: pa.array([k << ROW_BITS for k in range(len(files))], pa.int64())}))
    rows = place.join(F.broadcast(first), f"{number}file")
    return rows.select(*docs.columns, (F.col(number) + F.col(f"{number}index")).alias(number)), number


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects, null and empty texts among them.

    Repeated rows share their fate, and a null id makes no difference. An empty table stays empty.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet") \
        .select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels), with_rows=True)
    return scored.filter("predicted = 1").select("row.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter, or with less than half of the text in any one language.

    Languages are learned from ``docs`` themselves; if none is labelled, no document stays.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    found = language_id.identify_languages(docs, language_id.learn_languages(docs, labels),
                                           with_rows=True)
    sure = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= SURE_OF_LANGUAGE)
    return found.filter(sure).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near-duplicates.

    Rows are told apart by their numbers, so that repeated rows and rows without an id are copies
    like any others. Texts without words are no copies of anything, and stay.
    """
    rows, number = numbered(docs)
    groups = near_texts(rows.select(F.col(number).alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias(number), "component_id")
    members = stored(groups.join(rows.select(number, "doc_id"), number), "group-members")
    firsts = members.groupBy("component_id").agg(F.min_by(
        number, F.struct(F.col("doc_id").isNull(), "doc_id", number)).alias(number))
    copies = members.join(firsts, number, "left_anti").select(number)
    return rows.join(copies, number, "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, also those without an id."""
    rows, number = numbered(docs)
    found = find_benchmark_items(rows.select(F.col(number).alias("doc_id"), "text"),
                                 spark.read.parquet(f"{root}/benchmark.parquet"))
    found = found.select(F.col("doc_id").alias(number)).distinct()
    return rows.join(found, number, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encodes the documents as SentencePiece ids and confirms that they decode to the text.

    Null and empty texts have no ids.
    """
    return round_trips(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
