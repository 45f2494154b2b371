"""Results must not depend on the session time zone: wall-clock columns are zone-less and the
extract time is an instant."""

import pytest

from reelhouse.plans import jobs

from .compare import assert_same_rows, rows_of_spark

JOBS = ["late_arriving_rentals", "rewards_report", "customer_balance", "overdue_open_rentals",
        "monthly_store_revenue", "customer_rfm", "approx_rental_hours_quantiles"]


@pytest.mark.parametrize("name", JOBS)
def test_same_answer_in_another_time_zone(spark, sf001, name):
    before = rows_of_spark(getattr(jobs, name)(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = rows_of_spark(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(after, before)
