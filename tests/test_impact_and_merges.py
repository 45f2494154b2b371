"""Deletions, merged patrons, text batches and histories against plain Python over small tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.operators import changes, patrons
from reelhouse.operators.running import running
from reelhouse.plans import jobs, tables
from reelhouse.sources.schemas import DECLARED_KEYS, DECLARED_REFERENCES, SOURCE_SCHEMAS


def walk(rows, table, key):
    """What goes with a record, found by visiting rows one at a time."""
    ids = {name: next(cols for owner, cols in DECLARED_KEYS if owner == name) for name in rows}
    start = {(table, tuple(r[c] for c in ids[table])): r
             for r in rows[table] if r[ids[table][0]] == key}
    seen, newest, level = dict.fromkeys(start, 0), start, 0
    cleared = {}
    while newest:
        level, found = level + 1, {}
        for child, col, parent, pcol in DECLARED_REFERENCES:
            lost = {r[pcol] for (name, _), r in newest.items() if name == parent}
            for row in rows[child] if lost else ():
                if row[col] in lost:
                    place = (child, tuple(row[c] for c in ids[child]))
                    if (child, col) == ("payment", "rental_id"):
                        cleared.setdefault(place, level)
                    elif place not in seen:
                        seen[place], found[place] = level, row
        newest = found
    counts = Counter((name, at, "delete") for (name, _), at in seen.items() if at)
    return counts + Counter((name, at, "set null") for (name, place), at in cleared.items()
                            if (name, place) not in seen)


def test_patrons_are_merged_along_chains(spark, tmp_path):
    rows = [(5, 1, "Ann", "Lee", "a@x"), (3, 1, " ann ", "LEE", None), (9, 1, "Bo", "Ray", "A@X "),
            (2, 2, "Ann", "Lee", "a@x"), (7, None, "Ann", "Lee", "a@x"), (8, 1, "", "Lee", " "),
            (10, 1, "", "Lee", ""), (11, 1, "Ánn", "Lee", None)]
    patron = spark.createDataFrame([(i, 1, f, n, e, a, True, None, None) for i, a, f, n, e in rows],
                                   SOURCE_SCHEMAS["patron"])
    rental = spark.createDataFrame([(i, None, 1, c, None, 1, None) for i, c in enumerate(
        [5, 5, 9, 3, 2, None])], SOURCE_SCHEMAS["rental"])
    payment = spark.createDataFrame([(1, 9, 1, None, Decimal(1), None, None)],
                                    SOURCE_SCHEMAS["payment"])
    out = str(tmp_path)
    found = jobs.merge_duplicate_patrons(patron, rental, payment, out).collect()
    assert sorted(map(tuple, found)) == [(5, 3, 2, 0), (9, 3, 1, 1)]
    written = {name: spark.read.parquet(f"{out}/{tables.latest_version(spark, out)}/{name}")
               for name in ("patron", "rental", "payment")}
    assert sorted(r.customer_id for r in written["patron"].collect()) == [2, 3, 7, 8, 10, 11]
    assert sorted(str(r.customer_id) for r in written["rental"].collect()) \
        == ["2", "3", "3", "3", "3", "None"]
    assert patrons.duplicate_patrons(written["patron"]).count() == 0


def test_text_batches_are_typed_defaulted_and_refused(spark, tmp_path):
    columns = "rating string, length string, release_year string, title string, film_id string"
    batch = spark.createDataFrame([
        (None, "90", "2020", " A ", "1"), ("G", None, None, "", "2"), ("pg-13", "90", None, "B", "3"),
        ("G", "-1", None, "C", "4"), ("G", "ninety", None, None, "5"), ("G", "1", "70000", "D", "6"),
        ("G", "1", None, "E", None)], columns)
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    films = jobs.load_film_batch(batch, str(tmp_path), now)
    assert [f.dataType for f in films.schema] == [f.dataType for f in SOURCE_SCHEMAS["film"]]
    rows = {r.film_id: r for r in films.withColumn("at", F.unix_seconds("last_update")).collect()}
    assert {i: (r.title, r.rating, r.length) for i, r in rows.items()} \
        == {1: (" A ", None, 90), 2: ("", "G", None)}
    assert (rows[1].rental_duration, rows[1].rental_rate, rows[1].replacement_cost, rows[1]["at"],
            rows[1].language_id) == (3, Decimal("4.99"), Decimal("19.99"), now.timestamp(), None)
    version = tables.latest_version(spark, str(tmp_path))
    refused = spark.read.parquet(f"{tmp_path}/{version}/quarantine/film").collect()
    assert sorted(tuple(r.broken_rules) for r in refused) == [
        ("film_id:not_null",), ("length:range",), ("length:type", "title:not_null"),
        ("rating:domain",), ("release_year:type",)]


def test_histories_and_titles_of_a_busy_film(spark, monkeypatch):
    monkeypatch.setattr(changes, "EVENTS_AT_ONCE", 3)

    def at(day):
        return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)

    film = spark.createDataFrame([(1, "A", None), (2, "B", "b")],
                                 "film_id long, title string, description string")
    events = [(1, "U", 1, 1, "A", None), (2, "U", 1, 1, "a", None), (3, "U", 1, 3, "a", "x"),
              (4, "D", 2, None, None, None), (5, "I", None, 2, "B", "b"), (6, "X", 3, 3, "?", "?"),
              (7, "U", 9, 3, "a", "x"), (8, "D", 8, None, None, None), (9, "I", None, 1, None, None)]
    feed = spark.createDataFrame(
        [(s, op, old, None, None, new, title, text, at(s)) for s, op, old, new, title, text in events]
        + [(2, "U", 1, None, None, 1, "a", None, at(2))], SOURCE_SCHEMAS["film_change"])
    history = changes.film_history(film, feed)
    found = {(r.film_id, r.from_seq, r.title, r.description, r.valid_to and r.valid_to.day)
             for r in history.collect()}
    assert found == {(1, None, "A", None, 2), (1, 2, "a", None, 3), (1, 9, None, None, None),
                     (3, 3, "a", "x", None), (2, None, "B", "b", 4), (2, 5, "B", "b", None)}
    inventory = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4)],
                                      "inventory_id long, film_id long")
    rental = spark.createDataFrame(
        [(copy * 100 + day, copy, dt.datetime(2024, 1, day)) for copy in (1, 2, 3, 4, 5)
         for day in range(1, 12)], "rental_id long, inventory_id long, rental_date timestamp_ntz")
    titles = {r.rental_id: (r.title, r.from_seq, r.listed) for r in
              changes.rental_titles_when_rented(rental, inventory, history).collect()}
    assert len(titles) == 44 and titles[101] == ("A", None, True) and titles[102] == ("a", 2, True)
    assert titles[103] == ("a", 2, False) and titles[109] == (None, 9, True)
    assert titles[204] == ("B", None, False) and titles[302] == titles[401] == (None, None, False)


def test_running_values_do_not_depend_on_buckets(spark):
    rows = [(k, i, (i * 7919 + k) % 23 - 11) for k in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "k long, i long, v long")
    for width in (1, 7, 1000):
        cut = df.withColumn("b", F.floor(F.col("i") / width))
        for combine, plain in ((F.sum, sum), (F.max, max)):
            for own in (True, False):
                found = running(cut, ["k"], "b", [F.col("i")], "v", combine, "total", own).collect()
                for r in found:
                    values = [v for k, i, v in rows if k == r.k and i < r.i + own]
                    assert r.total == (plain(values) if values else None)


def test_the_last_balance_is_what_the_patron_owes(spark, sf0001):
    statement = jobs.customer_statement(spark, sf0001)
    until = statement.filter("entry_at <= timestamp_ntz'2024-06-30 00:00:00'")
    last = until.groupBy("customer_id").agg(F.max_by("balance", F.struct(
        "entry_at", "kind", "entry_id")).alias("balance")).collect()
    owed = dict(jobs.customer_balance(spark, sf0001).collect())
    assert last and all(owed[r.customer_id] == r.balance for r in last)
    ageing = jobs.receivables_ageing(spark, sf0001, dt.datetime(2024, 6, 30)).collect()
    assert {r.customer_id: sum(r[1:5]) - r.credit for r in ageing} == owed
