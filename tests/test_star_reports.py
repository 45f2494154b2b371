"""Every job with a plain-SQL statement returns what DuckDB returns for that statement."""

import pytest

from reelhouse import plain_sql
from reelhouse.plans import jobs

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

ORDERED = {"top_films", "top_customers", "table_row_counts"}
NAMES = sorted(n for n in plain_sql.names() if hasattr(jobs, n))


def _check(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    expected = rows_of_duck(duck(root), plain_sql.statement(name))
    assert_same_rows(rows_of_spark(df), expected, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_plain_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_plain_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
