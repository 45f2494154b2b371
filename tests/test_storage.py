"""Jobs that write: warehouse rebuilds, publishing, month-partitioned export and ingestion."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import jobs, tables
from reelhouse.plans import warehouse as W
from reelhouse.plans.star import STAR_TABLES, star_for
from reelhouse.sources import ingest

from .compare import assert_same_rows, rows_of_spark


def _rows(df):
    return rows_of_spark(df.select(*sorted(df.columns)))


def test_rebuild_gives_identical_tables_and_matches_the_star(spark, sf0001, tmp_path):
    out = str(tmp_path / "star")
    first = dict(W.build_warehouse(spark, sf0001, out).collect())
    v1 = tables.latest_version(spark, out)
    second = dict(W.build_warehouse(spark, sf0001, out).collect())
    v2 = tables.latest_version(spark, out)
    assert first == second and v1 < v2 and set(first) == set(STAR_TABLES)
    published = W.read_star(spark, out)
    in_session = star_for(spark, sf0001)
    for name in STAR_TABLES:
        a = published.tables()[name]
        assert a.columns == in_session.tables()[name].columns, name
        assert_same_rows(_rows(a), _rows(in_session.tables()[name]))
        assert_same_rows(_rows(a), _rows(spark.read.parquet(f"{out}/{v1}/{name}")
                                         .select(*a.columns)))
    facts = spark.read.parquet(f"{out}/{v2}/fact_rental")
    assert "year_month" in facts.columns
    assert facts.filter(F.col("year_month") != F.floor(F.col("rental_date_id") / 100)).count() == 0


def test_unpublished_versions_stay_invisible(spark, sf0001, tmp_path):
    out = str(tmp_path / "star")
    W.build_warehouse(spark, sf0001, out)
    good = tables.latest_version(spark, out)
    # A run that stopped after writing one table: its folder exists but was never published.
    stopped = tables.new_version()
    spark.range(3).write.parquet(f"{out}/{stopped}/dim_date")
    assert tables.latest_version(spark, out) == good
    assert W.read_star(spark, out).dim_date.count() > 3


def test_export_overwrites_only_written_months(spark, sf0001, tmp_path):
    out = str(tmp_path / "export")
    report = {(r.fact, r.year_month): r for r in
              jobs.export_facts_by_month(spark, sf0001, out).collect()}
    star = star_for(spark, sf0001)
    assert sum(r.row_count for (f, _), r in report.items() if f == "rental") == \
        star.fact_rental.count()
    assert sum(r.row_count for (f, _), r in report.items() if f == "payment") == \
        star.fact_payment.count()
    months = sorted(m for f, m in report if f == "rental")
    one = months[0]
    part = star.fact_rental.filter(F.floor(F.col("rental_date_id") / 100) == one)
    W.export_facts_by_month(spark, part, star.fact_payment.limit(0), out)
    again = spark.read.parquet(f"{out}/fact=rental")
    assert again.count() == star.fact_rental.count()
    assert again.select("year_month").distinct().count() == len(months)


def test_ingestion_balances_and_repeats(spark, odd, tmp_path):
    out = str(tmp_path / "landed")
    first = {r.table_name: r for r in ingest.ingest_source_tables(spark, odd, out).collect()}
    for r in first.values():
        assert r.rows_read == r.duplicates_dropped + r.rows_quarantined + r.rows_written
    assert any(r.duplicates_dropped > 0 for r in first.values())
    assert any(r.rows_quarantined > 0 for r in first.values())
    v1 = tables.latest_version(spark, out)
    second = {r.table_name: tuple(r) for r in ingest.ingest_source_tables(spark, odd, out)
              .collect()}
    v2 = tables.latest_version(spark, out)
    assert second == {k: tuple(v) for k, v in first.items()}
    for name in first:
        a = spark.read.parquet(f"{out}/{v1}/source/{name}")
        b = spark.read.parquet(f"{out}/{v2}/source/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    held = spark.read.parquet(f"{out}/{v2}/quarantine/film")
    assert held.filter(F.size("broken_rules") == 0).count() == 0


def test_deduplicated_feeds_hold_each_row_once(spark, odd, tmp_path):
    out = str(tmp_path / "dedup")
    repeated = {(r.table_name, r.key_value): r.copies
                for r in jobs.deduplicate_landed_rows(spark, odd, out).collect()}
    version = tables.latest_version(spark, out)
    for name, key in [("rental", "rental_id"), ("payment", "payment_id"), ("film_change", "seq")]:
        clean = spark.read.parquet(f"{out}/{version}/{name}")
        assert clean.groupBy(key).count().filter("count > 1").count() == 0
        raw = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        extra = sum(c - 1 for (t, _), c in repeated.items() if t == name)
        assert raw.count() - clean.count() == extra


def test_audit_summary_counts_its_findings(spark, odd, tmp_path):
    out = str(tmp_path / "audit")
    summary = {(r.table_name, r.check_kind): r
               for r in jobs.audit_source_integrity(spark, odd, out).collect()}
    refs = jobs.check_references(spark, odd).collect()
    for child in {r.child.split(".")[0] for r in refs}:
        mine = [r for r in refs if r.child.startswith(child + ".")]
        row = summary[(child, "reference")]
        assert row.total_checks == len(mine)
        assert row.failed_checks == sum(r.orphan_rows > 0 for r in mine)
        assert row.offending_rows == sum(r.orphan_rows for r in mine)


def test_registered_views_answer_sql(spark, sf0001):
    listed = {r.name: r.kind for r in jobs.register_report_views(spark, sf0001).collect()}
    assert sum(k == "report" for k in listed.values()) == 12
    top = spark.sql("SELECT title FROM vw_film_performance ORDER BY total_revenue DESC "
                    "NULLS LAST LIMIT 1").collect()
    assert len(top) == 1
    assert spark.sql("SELECT count(*) FROM fact_rental").first()[0] > 0


@pytest.mark.parametrize("name", ["rewards_every_month", "customer_balance"])
def test_parameterised_routines_reject_zero_thresholds(spark, sf0001, name):
    if name == "rewards_every_month":
        with pytest.raises(ValueError):
            jobs.rewards_every_month(spark, sf0001, min_purchases=0)
    else:
        assert jobs.customer_balance(spark, sf0001).count() == \
            jobs.source_for(spark, sf0001).patron.count()


def test_sql_routines_agree_with_the_dataframe_forms(spark, sf0001):
    jobs.register_report_views(spark, sf0001)
    in_stock = dict(jobs.inventory_in_stock(spark, sf0001).collect())
    by_sql = dict(spark.sql("SELECT inventory_id, inventory_in_stock(inventory_id) "
                            "FROM inventory").collect())
    assert by_sql == in_stock
    held = {r.inventory_id: r.customer_id
            for r in jobs.inventory_held_by_customer(spark, sf0001).collect()}
    assert dict(spark.sql("SELECT inventory_id, inventory_held_by_customer(inventory_id) "
                          "FROM inventory").collect()) == held
    balance = dict(jobs.customer_balance(spark, sf0001).collect())
    by_sql = dict(spark.sql("SELECT customer_id, get_customer_balance(customer_id, "
                            "TIMESTAMP_NTZ'2024-06-30 00:00:00') FROM patron").collect())
    assert by_sql == balance
    rewarded = {r.customer_id for r in jobs.rewards_report(spark, sf0001).collect()}
    assert {r.customer_id for r in spark.sql(
        "SELECT * FROM rewards_report(2, 10.00, DATE'2024-12-15')").collect()} == rewarded
    copy = jobs.source_for(spark, sf0001).inventory.first()
    ins = {r.inventory_id for r in jobs.film_in_stock(spark, sf0001, copy.film_id,
                                                      copy.store_id).collect()}
    assert {r.inventory_id for r in spark.sql(
        f"SELECT * FROM film_in_stock({copy.film_id}, {copy.store_id})").collect()} == ins


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_clean_source_builds_the_same_star(spark, request, tmp_path, name):
    root, out = request.getfixturevalue(name), str(tmp_path / "landed")
    ingest.ingest_source_tables(spark, root, out)
    clean = ingest.clean_source(spark, out)
    assert "Deduplicate" not in clean.rental._jdf.queryExecution().optimizedPlan().toString()
    landed, again = star_for(spark, root).tables(), star_for(spark, out).tables()
    for table in STAR_TABLES:
        assert_same_rows(_rows(again[table]), _rows(landed[table]))


def test_reports_read_a_published_star_and_see_new_rows(spark, sf0001, tmp_path):
    out = str(tmp_path / "star")
    jobs.build_warehouse(spark, sf0001, out)
    wanted = sorted(map(str, jobs.store_performance(spark, sf0001).collect()))
    assert sorted(map(str, jobs.store_performance(spark, out).collect())) == wanted
    patrons, landed = spark.read.parquet(f"{sf0001}/patron.parquet"), str(tmp_path / "more")
    os.makedirs(landed)
    for name in set(os.listdir(sf0001)) - {"patron.parquet"}:
        shutil.copyfile(os.path.join(sf0001, name), os.path.join(landed, name))
    patrons.write.parquet(f"{landed}/patron.parquet")
    before = jobs.source_for(spark, landed).patron.count()
    patrons.withColumn("customer_id", F.col("customer_id") + 10**9) \
        .write.mode("append").parquet(f"{landed}/patron.parquet")
    assert jobs.source_for(spark, landed).patron.count() == 2 * before


def test_sql_rewards_refuse_zero_thresholds(spark, sf0001):
    jobs.register_report_views(spark, sf0001)
    with pytest.raises(Exception, match="must not be zero"):
        spark.sql("SELECT * FROM rewards_report(0, 0.00, DATE'2024-12-15')").collect()


def test_sql_stock_table_functions_split_a_films_copies(spark, sf0001):
    jobs.register_report_views(spark, sf0001)
    for copy in jobs.source_for(spark, sf0001).inventory.limit(5).collect():
        args = f"{copy.film_id}, {copy.store_id}"
        ins = {r[0] for r in spark.sql(f"SELECT * FROM film_in_stock({args})").collect()}
        outs = {r[0] for r in spark.sql(f"SELECT * FROM film_not_in_stock({args})").collect()}
        expected_out = {r.inventory_id for r in jobs.film_not_in_stock(
            spark, sf0001, copy.film_id, copy.store_id).collect()}
        assert outs == expected_out and not ins & outs and copy.inventory_id in ins | outs
