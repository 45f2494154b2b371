"""What executors hold at once and write stays small, however many pairs and partitions there are."""

import tracemalloc

import numpy as np

import corpus_pipeline
from reelhouse.llm import minhash_dedup
from reelhouse.operators.graph import connected_components
from reelhouse.session import stored


def peak_mb(work):
    work()  # tables made once for a worker do not count
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_comparing_many_pairs_takes_little_more_than_the_pairs():
    random = np.random.default_rng(1)
    signatures = np.where(random.random((1000, 144)) < 0.05,
                          random.integers(0, 2**16, (1000, 144)), 7).astype(np.uint16)
    i, j = np.triu_indices(1000, 1)
    assert peak_mb(lambda: minhash_dedup.likely_pairs(signatures, i, j, 0.85)) < 40


def test_confirming_pairs_holds_few_shingles():
    random = np.random.default_rng(2)
    pool = np.sort(random.integers(0, 2**63, 150, dtype=np.uint64))
    sets = [pool[random.random(150) > 0.09] for _ in range(1000)]
    i, j = np.triu_indices(1000, 1)
    labels = minhash_dedup._confirm(sets, np.arange(1000), i, j, 85)
    linked = [100 * len(both) >= 85 * (len(sets[a]) + len(sets[b]) - len(both))
              for a, b in ((0, 1), (0, 2), (5, 9)) for both in [np.intersect1d(sets[a], sets[b])]]
    assert all(labels[a] == labels[b] for (a, b), near in zip(((0, 1), (0, 2), (5, 9)), linked,
                                                              strict=True) if near)
    assert peak_mb(lambda: minhash_dedup._confirm(sets, np.arange(1000), i, j, 85)) < 40


def test_row_numbers_need_no_python_worker(spark):
    docs = stored(spark.range(10).toDF("doc_id"), "docs")
    plan = corpus_pipeline.numbered(docs)[0]._jdf.queryExecution().toString()
    assert "_metadata" in plan and "ExistingRDD" not in plan and "LogicalRDD" not in plan


def test_rounds_over_few_links_are_stored_in_few_files(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chain = spark.range(30).selectExpr("id as src", "id + 1 as dst")
        labels = connected_components(chain)
        assert {r.component for r in labels.collect()} == {0} and labels.count() == 31
        assert labels.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
