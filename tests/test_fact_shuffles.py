"""Stored facts: the landed rows are shuffled once for both their redeliveries and their join."""

import pytest
from pyspark.sql import functions as F

from reelhouse.sources.landing import Source, drop_redeliveries


@pytest.mark.parametrize("name, key, column", [("payment", "payment_id", "rental_id"),
                                               ("rental", "rental_id", "inventory_id")])
def test_redeliveries_and_join_share_a_shuffle(spark, name, key, column, capsys):
    once = spark.range(60).select(F.col("id").alias(key), F.when(F.col("id") % 5 > 0, F.col("id") % 7)
                                  .alias(column))
    raw = once.unionAll(once.filter(F.col(key) < 9))
    src = Source({name: drop_redeliveries(raw, name)}, "", {name: raw})
    having, lacking = src.split_by(name, column)
    assert sorted(map(tuple, having.collect())) == [(i, i % 7) for i in range(60) if i % 5]
    assert sorted(map(tuple, lacking.collect())) == [(i, None) for i in range(0, 60, 5)]
    other = spark.range(7).withColumnRenamed("id", column)
    having.join(other.hint("merge"), column).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
