"""Each stage of the corpus pipeline on made-up rows, null ids and repeated rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.session import stored

SCHEMA = "doc_id long, text string, lang string, _row string"


def prose(seed, letters="abcdefghij", n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def texts(frame):
    return sorted((r.doc_id or -1, r.text or "", r.lang or "", r._row or "") for r in frame.collect())


@pytest.fixture
def root(spark, tmp_path):
    spark.createDataFrame([(i, i % 2, 0) for i in range(400)],
                          "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(-1, n=20))], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_quality_stage_drops_rejected_documents(spark, root):
    rows = [(i, prose(i) if i % 2 else prose(i).replace(" ", "$$$ "), "a", "x") for i in range(400)]
    odd = [(None, prose(900), "a", None), (None, None, "a", None), (None, "", None, None)]
    docs = stored(spark.createDataFrame(rows + odd + rows[1:2], SCHEMA), "docs")
    kept = corpus_pipeline.keep_good_quality(spark, docs, root)
    assert kept.columns == docs.columns
    assert texts(kept) == texts(docs.filter("doc_id % 2 = 1 or length(text) > 9 and doc_id is null"))
    assert corpus_pipeline.keep_good_quality(spark, docs.limit(0), root).count() == 0


def test_language_stage_drops_documents_without_one(spark, root):
    rows = [(i, prose(i, "abcd" if i % 2 else "wxyz"), "ab" if i % 2 else "yz", "x")
            for i in range(200)]
    odd = [(None, prose(900, "abcd"), None, None), (None, "5 × 7 = 35", None, None),
           (None, None, None, None)]
    docs = stored(spark.createDataFrame(rows + odd, SCHEMA), "docs")
    kept = corpus_pipeline.keep_known_language(spark, docs, root)
    assert texts(kept) == texts(docs.filter("doc_id is not null or text like '% a%'"))
    assert corpus_pipeline.keep_known_language(spark, docs.limit(0), root).count() == 0


def test_benchmark_stage_drops_items_in_documents_without_an_id(spark, root):
    item = prose(-1, n=20)
    docs = stored(spark.createDataFrame(
        [(None, "so " + item, "a", "1"), (None, prose(5), "a", "2"), (3, item, "a", "3"),
         (3, prose(6), "a", "4"), (4, None, None, None)], SCHEMA), "docs")
    kept = corpus_pipeline.drop_benchmark_items(spark, docs, root)
    assert texts(kept) == texts(docs.filter("_row in ('2', '4') or doc_id = 4"))


def test_row_numbers_outlast_a_change_of_cores(spark, monkeypatch):
    docs = stored(spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("_row"))
                  .repartition(16), "docs")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for most in (corpus_pipeline.MOST_FILES, 3):
        monkeypatch.setattr(corpus_pipeline, "MOST_FILES", most)
        rows, number = corpus_pipeline.numbered(docs)
        before = dict(rows.select("doc_id", number).collect())
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        try:
            again = rows.filter("doc_id >= 0").select("doc_id", number)
            assert again.rdd.getNumPartitions() > 8 and dict(again.collect()) == before
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        assert number != "_row" and len(set(before.values())) == 4000
    assert corpus_pipeline.numbered(spark.range(5).toDF("doc_id"))[0].count() == 5


def test_encoding_stage_gives_ids_for_every_row(spark, root):
    docs = spark.createDataFrame([(1, "A text.", "a", ""), (1, None, None, None),
                                  (None, "A text.", "a", "")], SCHEMA)
    rows = corpus_pipeline.encode(spark, docs, root).collect()
    assert len(rows) == 3 and all(r.round_trip for r in rows)
