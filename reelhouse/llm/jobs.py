"""The training-data operators applied to whole landed tables.

Each job is a function of ``(spark, root)``, where ``root`` is the folder that holds the tables
(``<table>.parquet``). Jobs with a tokenizer read its file from the folder that the environment
variable TOKENIZER_DIR names, unless they are given another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, licenses, minhash_dedup, quality, sharding
from reelhouse.llm import embedding_dedup, language_id, sentencepiece_codec, token_codes
from reelhouse.llm import packing, token_counts
from reelhouse.session import scratch_path

SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deals the documents over 24 equal shards by their ids."""
    return sharding.assign_shards(_table(spark, root, "documents"), [1.0] * SHARDS)


def write_token_ids(spark: SparkSession, root: str, out: str | None = None,
                    tokenizers: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as addressable codes and reports what they hold."""
    out = out or scratch_path(spark, "token-codes")
    token_codes.write_token_codes(_table(spark, root, "documents"), out,
                                  _tokenizer(tokenizers, "byte_bpe_50k.json"))
    return token_codes.read_token_codes(spark, out)


def sentencepiece_round_trip(spark: SparkSession, root: str,
                             tokenizers: str | None = None) -> DataFrame:
    """Encodes all documents with a SentencePiece model and decodes them again."""
    return sentencepiece_codec.round_trips(_table(spark, root, "documents"),
                                           _tokenizer(tokenizers, "piece_bpe_32k.model"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Finds the documents, and lines of documents, that are known licence texts."""
    return licenses.find_licenses(_table(spark, root, "documents"),
                                  licenses.known_licenses(spark))


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores the quality of all documents, learned from the labelled ones."""
    documents = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(documents, quality.learn_quality(documents, labels))


def link_near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links embeddings of one label with a cosine of 0.98 or more."""
    return embedding_dedup.near_embeddings(_table(spark, root, "embeddings"))


def link_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Links documents that share 85 % of their five-word shingles."""
    return minhash_dedup.near_texts(_table(spark, root, "documents"))


def find_benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """Finds benchmark items in the documents, reworded numbers, names and units included."""
    return decontamination.find_benchmark_items(_table(spark, root, "documents"),
                                                _table(spark, root, "benchmark"))


def count_tokens_after_redaction(spark: SparkSession, root: str,
                                 tokenizers: str | None = None) -> DataFrame:
    """Counts the tokens of all documents, redacts contact data, and updates the counts.

    Returns doc_id, n_tokens, n_edits, edited_tokens and encoded_letters (how many characters the
    update had to encode).
    """
    file = _tokenizer(tokenizers, "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_table(spark, root, "documents"), file)
    edited = token_counts.recount_edited(counted, token_counts.contact_edits, file)
    return edited.select("doc_id", F.col("tokens_before").alias("n_tokens"), "n_edits",
                         F.get("tokens", F.lit(1)).alias("edited_tokens"), "encoded_letters")


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Labels the language of all documents, learned from the labelled ones."""
    documents = _table(spark, root, "documents")
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    return language_id.identify_languages(documents,
                                          language_id.learn_languages(documents, labels))


def pack_token_sequences(spark: SparkSession, root: str,
                         tokenizers: str | None = None) -> DataFrame:
    """Packs the tokens of all documents into full sequences of up to 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, root, "documents"),
                                    _tokenizer(tokenizers, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "context_size", "step_id")
