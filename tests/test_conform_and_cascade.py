"""Insert semantics and cascading key changes over the declared references."""

import datetime as dt
from decimal import Decimal

import pytest
from reelhouse.sources.conform import conform
from reelhouse.sources.schemas import SOURCE_SCHEMAS


def test_conform_orders_casts_and_fills_only_omitted_columns(spark):
    # Made-up film rows for the test: one omits the defaulted columns, one sets rating to NULL.
    rows = spark.createDataFrame([(2, "B", None), (1, "A", "PG")],
                                 "film_id int, title string, rating string")
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    got = {r.film_id: r for r in conform(rows, "film", now).collect()}
    assert conform(rows, "film").columns == SOURCE_SCHEMAS["film"].fieldNames()
    assert got[1].rental_duration == 3 and got[1].rental_rate == Decimal("4.99")
    assert got[1].replacement_cost == Decimal("19.99") and got[1].rating == "PG"
    assert got[2].rating is None
    assert got[1].last_update.replace(tzinfo=dt.timezone.utc) == now


def test_conform_rejects_values_outside_the_declared_type(spark):
    rows = spark.createDataFrame([(1, "A", 1000.0)], "film_id int, title string, rental_rate double")
    with pytest.raises(Exception):
        conform(rows, "film").collect()
