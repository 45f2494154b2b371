"""Streaming jobs: feeds arrive as several files with redeliveries across files; the job stops,
starts again on the same checkpoint, and must end with the batch answer."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelhouse import plain_sql
from reelhouse.streaming import feeds
from reelhouse.streaming.sinks import PartedTable, SummedTable

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from .test_changes import replay


def _chunks(root, name, n, sort_key, redeliver=25):
    table = pq.read_table(os.path.join(root, f"{name}.parquet")).sort_by(sort_key)
    size = -(-table.num_rows // n)
    parts = [table.slice(i * size, size) for i in range(n)]
    # Redeliver the first rows of the first file inside the last one.
    parts[-1] = pa.concat_tables([parts[-1], parts[0].slice(0, redeliver)])
    return parts


def _land(folder, name, parts, start):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"{name}-{start + i:04d}.parquet"))


def _run_in_two_halves(folder, name, parts, job):
    _land(folder, name, parts[:2], 0)
    job()
    _land(folder, name, parts[2:], 2)
    return job()


def _expected(root, name):
    return rows_of_duck(duck(root), plain_sql.statement(name))


def test_payment_streams_survive_a_restart(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    parts = _chunks(sf001, "payment", 4, "payment_id")
    daily = feeds.StreamRun(str(tmp_path / "daily"))
    rollup = feeds.StreamRun(str(tmp_path / "rollup"))

    def both():
        return (feeds.store_daily_revenue(spark, feed, sf001, daily, files_per_batch=1),
                feeds.payment_rollup(spark, feed, rollup, files_per_batch=1))

    got_daily, got_rollup = _run_in_two_halves(feed, "payment", parts, both)
    assert_same_rows(rows_of_spark(got_daily), _expected(sf001, "stream_store_daily_revenue"))
    assert_same_rows(rows_of_spark(got_rollup), _expected(sf001, "stream_payment_rollup"))


def test_rental_streams_survive_a_restart(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    parts = _chunks(sf001, "rental", 4, "rental_id")
    counts = feeds.StreamRun(str(tmp_path / "counts"))
    landing = feeds.StreamRun(str(tmp_path / "landing"))

    def both():
        return (feeds.open_rentals_by_store(spark, feed, sf001, counts, files_per_batch=1),
                feeds.rental_dedup(spark, feed, landing, files_per_batch=1))

    got_counts, got_rentals = _run_in_two_halves(feed, "rental", parts, both)
    assert_same_rows(rows_of_spark(got_counts), _expected(sf001, "stream_open_rentals_by_store"))
    assert_same_rows(rows_of_spark(got_rentals), _expected(sf001, "stream_rental_dedup"))


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table = SummedTable(str(tmp_path / "sums"), ["k"], ["v"], partition="k")
    batch = spark.createDataFrame([(1, 10), (2, 5), (1, 1)], "k long, v long")
    table.apply(batch, 0)
    table.apply(spark.createDataFrame([(2, 7), (3, 1)], "k long, v long"), 1)
    once = sorted(tuple(r) for r in table.read(spark).collect())
    table.apply(spark.createDataFrame([(2, 7), (3, 1)], "k long, v long"), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == once == [
        (1, 11), (2, 12), (3, 1)]


def test_film_text_sync_survives_a_restart(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    parts = _chunks(sf001, "film_change", 3, "seq", redeliver=2)
    run = feeds.StreamRun(str(tmp_path / "film_text"))
    got = _run_in_two_halves(feed, "film_change", parts,
                             lambda: feeds.sync_film_text(spark, feed, sf001, run,
                                                          files_per_batch=1))
    film = pq.read_table(os.path.join(sf001, "film.parquet")).to_pylist()
    events = pq.read_table(os.path.join(sf001, "film_change.parquet")).to_pylist()
    rows = [(f["film_id"], f["title"], f["description"]) for f in film]
    assert sorted(tuple(r) for r in got.collect()) == replay(rows, events, ("I", "U", "D"))


def test_parts_skip_unfinished_writes_and_keep_an_emptied_table(spark, tmp_path):
    start = spark.createDataFrame([(1,)], "k long")
    table = PartedTable(str(tmp_path / "t"), "k", "k long", lambda _: start)
    # Made-up leftover of a batch that never finished: rows without a list of parts.
    start.write.parquet(str(tmp_path / "t/data/batch=0/_part=3"))
    assert [r.k for r in table.latest(spark).collect()] == [1]
    table.apply(start, ["k"], 0, lambda old, new: old.unionByName(new))
    assert table.latest(spark).count() == 2
    table.apply(start, ["k"], 1, lambda old, new: old.join(new, "k", "left_anti"))
    assert table.latest(spark).count() == 0


def test_a_batch_writes_only_the_parts_it_touches_and_only_once(spark, tmp_path):
    start = spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    start = start.unionByName(spark.createDataFrame([(None, "old")], "k long, v string"))
    table = PartedTable(str(tmp_path / "t"), "k", "k long, v string", lambda _: start, parts=16)

    def replace(old, new):
        return old.join(new, "k", "left_anti").unionByName(new)

    for batch_id, key in enumerate((5, 5, 2000)):
        rows = spark.createDataFrame([(key, f"new {batch_id}")], "k long, v string")
        table.apply(rows, ["k"], batch_id, replace)
        table.apply(rows, ["k"], batch_id, lambda old, new: old.limit(0))  # a replay
        assert len(list((tmp_path / f"t/data/batch={batch_id}").glob("_part=*"))) == 1
    found = table.latest(spark).collect()
    assert len(found) == 1002
    assert {(r.k, r.v) for r in found if r.v != "old"} == {(5, "new 1"), (2000, "new 2")}


def test_feed_can_be_a_folder_of_part_files(spark, sf0001, tmp_path):
    payments = spark.read.parquet(f"{sf0001}/payment.parquet")
    payments.repartition(3).write.parquet(str(tmp_path / "feed/payment.parquet"))
    run = feeds.StreamRun(str(tmp_path / "out"))
    rollup = feeds.payment_rollup(spark, str(tmp_path / "feed"), run)
    assert rollup.agg({"total_payments": "sum"}).first()[0] == payments.distinct().count()
