"""Jobs whose answer is an estimate, a sample, a model or a graph: checked against exact
brute-force answers or their stated bounds."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.functions.dates import month_key
from reelhouse.operators import analytics, keys, models, routines
from reelhouse.plans import jobs


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _distinct(rows, key):
    return list({r[key]: r for r in rows}.values())


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    ids = [7, 0, 10**15, 3, 999, 12, 10**12 + 5] + list(range(100, 5000, 7))
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    expected = {k: n + 1 for n, k in enumerate(sorted(ids))}
    for parts, buckets in [(1, None), (7, 3), (13, 200)]:
        got = dict(keys.assign_surrogate_keys(df.repartition(parts), "k", "key", buckets)
                   .select("k", "key").collect())
        assert got == expected


def test_insert_if_absent_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old")], "id long, v string")
    rows = spark.createDataFrame([(2, "new"), (3, "new"), (3, "new")], "id long, v string")
    got = sorted(tuple(r) for r in keys.insert_if_absent(target, rows.distinct(), "id").collect())
    assert got == [(1, "old"), (2, "old"), (3, "new")]


def test_distinct_customer_estimates_within_bounds(spark, sf001):
    inventory = {r["inventory_id"]: r["store_id"] for r in _table(sf001, "inventory")}
    exact = defaultdict(set)
    for r in _table(sf001, "rental"):
        if r["inventory_id"] in inventory:
            d = r["rental_date"]
            exact[(d.year * 100 + d.month, inventory[r["inventory_id"]])].add(r["customer_id"])
    got = {(r.year_month, r.store_id): r.customers
           for r in jobs.approx_distinct_customers_by_store_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.04 for e in errors) >= 0.95 * len(errors)


def test_rental_hour_quantiles_are_observed_values_of_the_right_rank(spark, sf001):
    inventory = {r["inventory_id"]: r["store_id"] for r in _table(sf001, "inventory")}
    hours = defaultdict(list)
    for r in _distinct(_table(sf001, "rental"), "rental_id"):
        if r["return_date"] is not None and r["inventory_id"] in inventory:
            delta = r["return_date"] - r["rental_date"]
            hours[inventory[r["inventory_id"]]].append(delta.total_seconds() / 3600)
    got = {r.store_id: r for r in jobs.approx_rental_hours_quantiles(spark, sf001).collect()}
    assert set(got) == set(hours)
    for store, values in hours.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[store][col]
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, f"{v} is not a value of store {store}"
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_frequent_films_bounds(spark, sf001):
    inventory = {r["inventory_id"]: r["film_id"] for r in _table(sf001, "inventory")}
    counts = Counter(inventory[r["inventory_id"]]
                     for r in _distinct(_table(sf001, "rental"), "rental_id")
                     if r["inventory_id"] in inventory)
    n = sum(counts.values())
    got = dict(jobs.approx_frequent_films(spark, sf001).collect())
    assert {f for f, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[f] >= 0.005 * n and abs(c - counts[f]) <= 0.001 * n for f, c in got.items())


def test_sample_is_repeatable_and_within_bounds(spark, sf001):
    src = jobs.source_for(spark, sf001)
    first = analytics.sample_rentals_by_store(src.rental, src.inventory, 0.01, seed=5)
    again = analytics.sample_rentals_by_store(src.rental.repartition(11), src.inventory, 0.01, 5)
    rows = sorted(r.rental_id for r in first.collect())
    assert rows == sorted(r.rental_id for r in again.collect())
    assert len(rows) == len(set(rows))
    sizes = Counter(r.store_id for r in first.collect())
    population = Counter(r.store_id for r in analytics.rentals_at_stores(
        src.rental, src.inventory).collect())
    for store, n in population.items():
        assert abs(sizes.get(store, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_stock_lists_partition_the_inventory(spark, sf001):
    src = jobs.source_for(spark, sf001)
    ins = {r.inventory_id for r in routines.film_in_stock(src.inventory, src.rental).collect()}
    outs = {r.inventory_id for r in routines.film_not_in_stock(src.inventory, src.rental)
            .collect()}
    everything = {r.inventory_id for r in src.inventory.collect()}
    assert ins.isdisjoint(outs) and ins | outs == everything
    stock = jobs.stock_by_film_store(spark, sf001).collect()
    assert all(r.in_stock + r.out == r.copies for r in stock)
    assert sum(r.out for r in stock) == len(outs)


def test_payment_amounts_reconcile(spark, sf001):
    row = jobs.reconcile_payment_rollup(spark, sf001).first()
    assert row.rollup_total + row.off_calendar == row.star_payments
    assert row.all_payments - row.star_payments == row.dropped


def test_costar_graph_matches_union_find(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    links = {(r["actor_id"], r["film_id"]) for r in _table(root, "film_actor")}
    actors = {r["actor_id"] for r in _table(root, "actor")}
    parent = {a: a for a in actors | {a for a, _ in links}}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_film = defaultdict(list)
    for a, f in links:
        by_film[f].append(a)
    for cast in by_film.values():
        for a in cast[1:]:
            ra, rb = find(cast[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    smallest = {a: min(ms) for ms in members.values() for a in ms}
    got = dict(jobs.actor_costar_components(spark, root).collect())
    assert got == {a: smallest[a] for a in actors}
    # Breadth-first distances from the most prolific actor.
    films_of = Counter(a for a, _ in links)
    source = min(films_of, key=lambda a: (-films_of[a], a))
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for a in frontier:
            for f in {f for b, f in links if b == a}:
                for b in by_film[f]:
                    if b not in dist:
                        dist[b] = dist[a] + 1
                        nxt.append(b)
        frontier = nxt
    got = dict(jobs.actor_costar_distance(spark, root).collect())
    assert got == {a: dist.get(a) for a in actors}


def test_churn_scores_rank_held_out_patrons(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = dict(jobs.patron_churn_model(spark, root, out=str(tmp_path / "churn")).collect())
    patrons = {r["customer_id"]: r["active"] for r in _table(root, "patron")}
    assert set(scores) == set(patrons) and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[c], not a) for c, a in patrons.items() if c % 5 == 0 and c != 1]
    pos = [s for s, y in held if y]
    neg = [s for s, y in held if not y]
    assert len(pos) >= 20 and len(neg) >= 20
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.70
    again = dict(jobs.patron_churn_model(spark, root, out=str(tmp_path / "again")).collect())
    assert again == pytest.approx(scores)


def test_segments_recommendations_and_forecast(spark, sf001):
    src = jobs.source_for(spark, sf001)
    segments = jobs.patron_segments(spark, sf001, k=4).collect()
    assert len(segments) == src.patron.count()
    assert {r.segment for r in segments} <= {0, 1, 2, 3}
    rented_by = {r.customer_id: r["count"]
                 for r in src.rental.groupBy("customer_id").count().collect()}
    assert all(r.rentals == rented_by.get(r.customer_id, 0) for r in segments)
    recs = jobs.film_recommendations(spark, sf001, n=5)
    rented = (src.rental.join(src.inventory, "inventory_id")
              .select("customer_id", "film_id").distinct())
    assert recs.join(rented, ["customer_id", "film_id"]).count() == 0
    assert recs.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 5
    assert recs.join(src.patron, "customer_id", "left_anti").count() == 0
    assert recs.join(src.film, "film_id", "left_anti").count() == 0
    forecast = jobs.monthly_rental_forecast(spark, sf001, horizon=3).collect()
    per_store = Counter(r.store_id for r in forecast)
    assert set(per_store.values()) == {3}
    assert all(r.forecast_rentals >= 0 for r in forecast)


def test_sketched_groups_stay_within_bounds(spark, sf001):
    src = jobs.source_for(spark, sf001)
    exact = Counter()
    for r in (src.rental.join(src.inventory, "inventory_id").select(
            F.date_format("rental_date", "yyyyMM").cast("int").alias("m"), "store_id",
            "customer_id").distinct().groupBy("m", "store_id").count().collect()):
        exact[r.m, r.store_id] = r["count"]
    found = jobs.approx_distinct_customers_by_store_month(spark, sf001).collect()
    assert {(r.year_month, r.store_id): r.customers for r in found} == exact
    # Made-up rentals: one store and month with 60,000 customers.
    many = spark.range(60_000).select(F.lit(1).alias("inventory_id"), F.col("id").alias(
        "customer_id"), F.lit("2024-05-06").cast("timestamp_ntz").alias("rental_date"))
    large = analytics.approx_distinct_customers_by_store_month(
        many, src.inventory.limit(1).withColumn("inventory_id", F.lit(1))).first()
    assert abs(large.customers - 60_000) <= 0.02 * 60_000


def test_forecast_beats_the_mean_of_the_last_months_on_held_out_quarters(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    src = jobs.source_for(spark, root)
    monthly = {(r.store_id, r.year_month): r.n for r in src.rental.join(src.inventory, "inventory_id")
               .groupBy("store_id", month_key("rental_date").alias("year_month"))
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    months = sorted({month for _, month in monthly})
    for end in (0, 3, 6, 9):
        held_out = months[len(months) - end - 3:len(months) - end]
        earlier = [m for m in months if m < held_out[0]]
        known = src.rental.filter(month_key("rental_date") < held_out[0])
        forecast = {(r.store_id, r.year_month): r.forecast_rentals
                    for r in models.monthly_rental_forecast(known, src.inventory).collect()}
        assert {month for _, month in forecast} == set(held_out)
        mean = {(store, m): sum(monthly.get((store, k), 0) for k in earlier[-3:]) / 3
                for store, m in forecast}
        errors = [sum(abs(guess[k] - monthly.get(k, 0)) for k in forecast)
                  for guess in (forecast, mean)]
        assert errors[0] < errors[1]


def test_patrons_without_rentals_get_the_most_rented_films(spark, sf001):
    src = jobs.source_for(spark, sf001)
    new = src.patron.join(src.rental, "customer_id", "left_anti")
    found = jobs.film_recommendations(spark, sf001, n=5).join(new, "customer_id", "left_semi")
    assert found.count() == 5 * new.count() > 0 and found.select("film_id").distinct().count() == 5
