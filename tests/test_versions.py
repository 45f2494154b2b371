"""Nightly loads and comparisons of versions, against full rebuilds."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.plans import jobs, tables
from reelhouse.plans import versions as V
from reelhouse.plans.star import STAR_TABLES, read_star, star_for

from .compare import assert_same_rows, rows_of_spark

DECEMBER = "2024-12-01 00:00:00"


@pytest.fixture
def landing(sf0001, tmp_path):
    """A folder of landed tables whose files can be replaced."""
    folder = tmp_path / "landed"
    folder.mkdir()
    for name in os.listdir(sf0001):
        shutil.copyfile(os.path.join(sf0001, name), folder / name)
    return str(folder)


def replace(spark, root, name, change):
    """Lands another state of a table, computed from the full one."""
    path = os.path.join(root, f"{name}.parquet")
    rows = change(spark.read.parquet(path)).toArrow()
    os.remove(path)
    pq.write_table(rows, path)


def assert_same_star(one, other):
    for name in STAR_TABLES:
        a, b = one.tables()[name], other.tables()[name]
        assert_same_rows(rows_of_spark(a), rows_of_spark(b.select(*a.columns)))


def test_a_load_ends_where_a_rebuild_would(spark, sf0001, landing, tmp_path):
    star = str(tmp_path / "star")
    replace(spark, landing, "rental", lambda df: df.filter(F.col("rental_date") < DECEMBER)
            .withColumn("return_date", F.when(F.col("return_date") < DECEMBER,
                                              F.col("return_date"))))
    replace(spark, landing, "payment", lambda df: df.filter(F.col("payment_date") < DECEMBER))
    replace(spark, landing, "film", lambda df: df.withColumn(
        "title", F.when(F.col("film_id") % 5 == 1, "Old").otherwise(F.col("title"))))
    jobs.build_warehouse(spark, landing, star)
    first = read_star(spark, star)
    old = {r.rental_id: tuple(r) for r in first.fact_rental.collect()}

    report = jobs.incremental_warehouse_load(spark, sf0001, star)
    rows = {(r.fact, r.year_month): (r.rows_added, r.rows_changed) for r in report.collect()}
    star_now = read_star(spark, star)
    assert_same_star(star_now, star_for(spark, sf0001))
    wanted = {}
    for row in star_now.fact_rental.collect():
        at = 0 if row.rental_id not in old else 1 if old[row.rental_id] != tuple(row) else None
        if at is not None:
            wanted.setdefault(row.rental_date_id // 100, [0, 0])[at] += 1
    assert {month: tuple(n) for month, n in wanted.items()} \
        == {month: n for (fact, month), n in rows.items() if fact == "rental"}
    assert any(fact == "payment" for fact, _ in rows)
    kept = [f for f in star_now.folders["fact_rental"] if f.startswith(first.version)]
    assert len(kept) > 30, "months without changes keep their folders"

    assert jobs.incremental_warehouse_load(spark, sf0001, star).count() == 0
    assert tables.latest_version(spark, star) == star_now.version

    differences = jobs.compare_warehouse_versions(spark, star, first.version, star_now.version)
    months = {r.year_month: r for r in differences.filter("table_name = 'fact_rental'").collect()}
    assert {m: (r.rows_added, r.rows_changed) for m, r in months.items()} \
        == {month: n for (fact, month), n in rows.items() if fact == "rental"}


def test_rows_that_vanish_or_change_their_month(spark, sf0001, landing, tmp_path):
    star = str(tmp_path / "star")
    jobs.build_warehouse(spark, landing, star)
    day = F.lit("2022-05-05 00:00:00").cast("timestamp_ntz")
    replace(spark, landing, "rental", lambda df: df.filter("rental_id % 50 != 3").withColumn(
        "rental_date", F.when(F.col("rental_id") % 50 == 4, day).otherwise(F.col("rental_date"))))
    jobs.incremental_warehouse_load(spark, landing, star)
    assert_same_star(read_star(spark, star), star_for(spark, landing))


def test_a_stopped_load_leaves_the_star_as_it_was(spark, sf0001, landing, tmp_path, monkeypatch):
    star = str(tmp_path / "star")
    replace(spark, landing, "payment", lambda df: df.filter(F.col("payment_date") < DECEMBER))
    jobs.build_warehouse(spark, landing, star)
    before = read_star(spark, star)
    with monkeypatch.context() as patch:
        patch.setattr(V.R, "agg_payment_by_customer_month", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.incremental_warehouse_load(spark, sf0001, star)
    assert tables.latest_version(spark, star) == before.version
    assert_same_star(read_star(spark, star), star_for(spark, landing))


def test_reports_of_a_run_come_from_one_version(spark, sf0001, landing, tmp_path):
    star, out = str(tmp_path / "star"), str(tmp_path / "reports")
    jobs.build_warehouse(spark, landing, star)
    first = dict(jobs.refresh_reports(spark, star, out).collect())
    replace(spark, landing, "payment", lambda df: df.filter("payment_id % 2 = 0"))
    assert dict(jobs.refresh_reports(spark, star, out).collect()) == first
    fixed = read_star(spark, star)
    jobs.build_warehouse(spark, landing, star)
    again = dict(jobs.refresh_reports(spark, star, out).collect())
    assert again["payment_summary"] < first["payment_summary"] <= fixed.fact_payment.count()
    version = tables.latest_version(spark, out)
    written = spark.read.parquet(f"{out}/{version}/top_films")
    assert_same_rows(rows_of_spark(written), rows_of_spark(jobs.top_films(spark, star)))
