"""A hand-worked rental chain: two stores, three customers, three films, five rentals and five
payments (all made up for the test), with every expected value worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from reelhouse.operators import reports, routines, source_views
from reelhouse.plans.star import build_star
from reelhouse.sources.landing import Source
from reelhouse.sources.schemas import SOURCE_SCHEMAS

STAMP = dt.datetime(2005, 1, 1, tzinfo=dt.timezone.utc)


def t(month, day, hour=0, minute=0):
    return dt.datetime(2005, month, day, hour, minute)


ROWS = {
    "address": [
        dict(address_id=1, address="1 Main", district="D", city_id=1, city="Leth", country_id=1,
             country="Canada", phone="1", location=b"\x00"),
        dict(address_id=2, address="2 Main", district="D", city_id=2, city="Wood", country_id=2,
             country="Australia", phone="2", location=b"\x00"),
        dict(address_id=3, address="3 Main", district="D", city_id=1, city="Leth", country_id=1,
             country="Canada", phone="3", location=b"\x00"),
    ],
    "store": [dict(store_id=1, manager_staff_id=1, address_id=1),
              dict(store_id=2, manager_staff_id=2, address_id=2)],
    "staff": [dict(staff_id=1, first_name="Mo", last_name="Hill", address_id=1, store_id=1,
                   active=True, username="mo"),
              dict(staff_id=2, first_name="Jo", last_name="Stone", address_id=2, store_id=2,
                   active=True, username="jo")],
    "patron": [dict(customer_id=1, store_id=1, first_name="ANN", last_name="A", address_id=3,
                    active=True, create_date=t(1, 1)),
               dict(customer_id=2, store_id=1, first_name="BEN", last_name="B", address_id=3,
                    active=False, create_date=t(1, 1)),
               dict(customer_id=3, store_id=2, first_name="CAT", last_name="C", address_id=3,
                    active=True, create_date=t(1, 1))],
    "film": [dict(film_id=1, title="ALPHA", language_id=1, rental_duration=3,
                  rental_rate=D("2.99"), replacement_cost=D("19.99"), rating="G"),
             dict(film_id=2, title="BETA", language_id=1, rental_duration=5,
                  rental_rate=D("0.99"), replacement_cost=D("19.99"), rating="PG"),
             dict(film_id=3, title="GAMMA", language_id=1, rental_duration=3,
                  rental_rate=D("4.99"), replacement_cost=D("19.99"), rating="R")],
    "film_category": [dict(film_id=1, category_id=1, name="Action"),
                      dict(film_id=1, category_id=2, name="Comedy"),
                      dict(film_id=2, category_id=1, name="Action")],
    "actor": [dict(actor_id=1, first_name="MARY ANN", last_name="LEE"),
              dict(actor_id=2, first_name="BOB", last_name="RAY"),
              dict(actor_id=3, first_name="CY", last_name="NG")],
    "film_actor": [dict(actor_id=1, film_id=1), dict(actor_id=2, film_id=1),
                   dict(actor_id=1, film_id=2)],
    "film_change": [],
    "inventory": [dict(inventory_id=1, film_id=1, store_id=1),
                  dict(inventory_id=2, film_id=1, store_id=2),
                  dict(inventory_id=3, film_id=2, store_id=1),
                  dict(inventory_id=4, film_id=2, store_id=1)],
    "rental": [
        dict(rental_id=1, rental_date=t(5, 27, 23), inventory_id=1, customer_id=1,
             return_date=t(6, 1, 1), staff_id=1),
        dict(rental_id=2, rental_date=t(5, 28, 10), inventory_id=3, customer_id=1,
             return_date=None, staff_id=1),
        dict(rental_id=3, rental_date=t(5, 29, 10), inventory_id=2, customer_id=2,
             return_date=t(5, 30, 9), staff_id=2),
        dict(rental_id=4, rental_date=t(6, 5, 10), inventory_id=1, customer_id=2,
             return_date=None, staff_id=1),
        dict(rental_id=5, rental_date=t(5, 27, 8), inventory_id=1, customer_id=2,
             return_date=t(5, 27, 20), staff_id=1),
    ],
    "payment": [
        dict(payment_id=1, customer_id=1, staff_id=1, rental_id=1, amount=D("2.99"),
             payment_date=t(5, 27, 23)),
        dict(payment_id=2, customer_id=1, staff_id=1, rental_id=1, amount=D("2.00"),
             payment_date=t(6, 1, 1)),
        dict(payment_id=3, customer_id=1, staff_id=1, rental_id=2, amount=D("0.99"),
             payment_date=t(5, 28, 10)),
        dict(payment_id=4, customer_id=2, staff_id=1, rental_id=None, amount=D("1.00"),
             payment_date=t(5, 30, 12)),
        dict(payment_id=5, customer_id=2, staff_id=1, rental_id=4, amount=D("2.99"),
             payment_date=t(6, 5, 10)),
    ],
}


@pytest.fixture(scope="module")
def src(spark):
    tables = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [tuple(r.get(f.name, STAMP if f.name == "last_update" else None)
                      for f in schema.fields) for r in ROWS[name]]
        tables[name] = spark.createDataFrame(rows, schema)
    return Source(tables=tables, root="fixture", raw=tables)


@pytest.fixture(scope="module")
def star(src):
    return build_star(src)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_calendar_and_film_labels(star):
    days = star.dim_date.orderBy("date_id").collect()
    assert [d.date_id for d in days] == [20050527, 20050528, 20050529, 20050530, 20050531,
                                         20050601]
    assert [d.date_id for d in days if d.is_weekend] == [20050528, 20050529]
    assert days[0].day_name == "Friday" and days[0].month_name == "May"
    assert [r.category for r in star.dim_film.orderBy("film_id").collect()] == [
        "Action, Comedy", "Action", None]


def test_rental_facts(star):
    facts = by(star.fact_rental, "rental_id")
    assert [facts[i].days_rented for i in range(1, 6)] == [5, None, 1, None, 0]
    assert by(star.fact_payment, "payment_id")[4].rental_key is None


def test_monthly_rollups(star):
    films = by(star.dim_film, "film_key")
    stores = by(star.dim_store, "store_key")
    got = {(films[r.film_key].title, stores[r.store_key].store_id, r.year_month):
           (r.rental_count, r.revenue, r.avg_rental_days)
           for r in star.agg_rental_by_film_store_month.collect()}
    assert got == {("ALPHA", 1, 200505): (2, D("4.99"), D("3.33")),
                   ("ALPHA", 2, 200505): (1, None, D("1.00")),
                   ("BETA", 1, 200505): (1, D("0.99"), D("0.00"))}
    got = {(r.customer_key, r.year_month): (r.total_payments, r.total_amount, r.avg_payment)
           for r in star.agg_payment_by_customer_month.collect()}
    assert got == {(1, 200505): (2, D("3.98"), D("1.99")), (1, 200506): (1, D("2.00"), D("2.00")),
                   (2, 200505): (1, D("1.00"), D("1.00"))}


def test_listings_drop_off_calendar_rows(star):
    rentals = reports.rental_summary(star.fact_rental, star.dim_customer, star.dim_film,
                                     star.dim_store, star.dim_date)
    assert sorted(r.rental_id for r in rentals.collect()) == [1, 2, 3, 5]
    payments = by(reports.payment_summary(star.fact_payment, star.dim_customer, star.dim_date),
                  "payment_id")
    assert sorted(payments) == [1, 2, 3, 4] and payments[4].payment_type == "Other"


def test_film_performance_and_top_films(star):
    perf = reports.film_performance_by_id(star.dim_film, star.fact_rental, star.fact_payment,
                                          star.dim_store)
    got = {(r.title, r.store_id): (r.rental_count, r.total_revenue, r.avg_rental_days)
           for r in perf.collect()}
    assert got == {("ALPHA", 1): (3, D("7.98"), D("3.3333")), ("ALPHA", 2): (1, None, D("1.0000")),
                   ("BETA", 1): (1, D("0.99"), None), ("GAMMA", None): (0, None, None)}
    top = [(r.title, r.rental_count) for r in reports.top_films(perf).collect()]
    assert top == [("ALPHA", 3), ("BETA", 1), ("ALPHA", 1), ("GAMMA", 0)]


def test_customer_value_inflated_and_corrected(star):
    args = (star.dim_customer, star.fact_rental, star.fact_payment, star.dim_date)
    clv = by(reports.customer_lifetime_value_by_id(*args), "customer_id")
    assert (clv[1].rental_count, clv[1].lifetime_value, clv[1].last_payment_date,
            clv[1].avg_payment) == (2, D("11.96"), dt.date(2005, 6, 1), D("1.993333"))
    assert (clv[2].rental_count, clv[2].lifetime_value, clv[2].last_payment_date,
            clv[2].avg_payment) == (3, D("11.97"), dt.date(2005, 5, 30), D("1.995000"))
    assert (clv[3].rental_count, clv[3].lifetime_value, clv[3].avg_payment) == (0, None, None)
    top = [r.customer_name for r in reports.top_customers(
        reports.customer_lifetime_value_by_id(*args)).collect()]
    assert top == ["BEN B", "ANN A", "CAT C"]
    fixed = reports.customer_lifetime_value_by_id(*args, corrected=True)
    assert [r.customer_name for r in reports.top_customers(fixed).collect()][:2] == [
        "ANN A", "BEN B"]


def test_store_performance_and_sales(star, src):
    perf = by(reports.store_performance(star.dim_store, star.fact_rental, star.fact_payment),
              "store_id")
    assert (perf[1].total_rentals, perf[1].total_revenue, perf[1].unique_customers,
            perf[1].avg_transaction_value) == (4, D("8.97"), 2, D("2.242500"))
    assert (perf[2].total_rentals, perf[2].total_revenue, perf[2].unique_customers,
            perf[2].avg_transaction_value) == (1, None, 1, None)
    sales = source_views.sales_by_store(src.payment, src.rental, src.inventory, src.store,
                                        src.address, src.staff).collect()
    assert [tuple(r) for r in sales] == [("Leth,Canada", "Mo Hill", D("8.97"))]
    cats = source_views.sales_by_film_category(src.payment, src.rental, src.inventory, src.film,
                                               src.film_category).collect()
    assert [tuple(r) for r in cats] == [("Action", D("8.97")), ("Comedy", D("7.98"))]


def test_row_counts(star):
    got = {r.Table_Name: r.Row_Count for r in reports.table_row_counts(star.tables()).collect()}
    assert got == {"Actor Dimension": 3, "Category Dimension": 2, "Customer Dimension": 3,
                   "Date Dimension": 6, "Film Dimension": 3, "Film-Actor Facts": 3,
                   "Payment Aggregation": 3, "Payment Facts": 5, "Rental Aggregation": 3,
                   "Rental Facts": 5, "Store Dimension": 2}


def test_film_listings_and_actor_info(src):
    plain = source_views.film_list(src.film, src.film_category, src.film_actor, src.actor)
    proper = source_views.film_list(src.film, src.film_category, src.film_actor, src.actor,
                                    proper_case=True)
    assert plain.count() == 4
    assert {r.actors for r in plain.filter("FID = 1").collect()} == {"BOB RAY, MARY ANN LEE"}
    assert {r.actors for r in proper.filter("FID = 1").collect()} == {"Bob Ray, Mary ann Lee"}
    assert plain.filter("FID = 3").first().actors is None
    info = by(source_views.actor_info(src.actor, src.film_actor, src.film_category, src.film),
              "actor_id")
    assert info[1].film_info == "Action: ALPHA, BETA; Comedy: ALPHA"
    assert info[2].film_info == "Action: ALPHA; Comedy: ALPHA"
    assert info[3].film_info is None


def test_rewards_balance_and_stock(src):
    june = dt.date(2005, 6, 15)
    assert [r.customer_id for r in routines.rewards_report(
        src.payment, src.patron, 1, "3.00", june).collect()] == [1]
    assert routines.rewards_report(src.payment, src.patron, 2, "3.00", june).count() == 0
    with pytest.raises(ValueError):
        routines.rewards_report(src.payment, src.patron, 0, "3.00", june)
    balance = by(routines.customer_balance(src.patron, src.rental, src.inventory, src.film,
                                           src.payment, t(5, 31)), "customer_id")
    assert [balance[i].balance for i in (1, 2, 3)] == [D("2.00"), D("4.98"), D("0.00")]
    stock = by(routines.inventory_in_stock(src.inventory, src.rental), "inventory_id")
    assert sorted(i for i, r in stock.items() if r.in_stock) == [2, 4]
    held = by(routines.inventory_held_by_customer(src.inventory, src.rental), "inventory_id")
    assert held[1].customer_id == 2 and held[3].customer_id == 1 and held[2].customer_id is None
    assert [r.inventory_id for r in routines.film_in_stock(src.inventory, src.rental, 2, 1)
            .collect()] == [4]
    assert [r.inventory_id for r in routines.film_not_in_stock(src.inventory, src.rental, 2, 1)
            .collect()] == [3]
