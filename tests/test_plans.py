"""Physical plans: built-in expressions only, no pairwise joins, pruned and pushed-down scans."""

import pytest

from reelhouse.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = ["top_films", "top_customers", "film_performance", "customer_lifetime_value",
        "store_performance", "rental_summary", "payment_summary", "agg_rental_by_film_store_month",
        "agg_payment_by_customer_month", "sales_by_store", "sales_by_film_category",
        "film_list", "actor_info", "customer_balance", "rewards_report", "rewards_every_month",
        "stock_by_film_store", "monthly_store_revenue", "monthly_category_revenue",
        "actor_revenue", "check_unique", "check_references", "check_domains", "customer_rfm",
        "approx_distinct_customers_by_store_month", "approx_rental_hours_quantiles",
        "approx_frequent_films", "sample_rentals_by_store", "off_calendar_facts",
        "reconcile_payment_rollup", "reconcile_store_revenue", "late_arriving_rentals",
        "store_daily_activity", "film_category_mix_by_store", "film_text_search",
        "staff_activity", "patron_cohort_retention"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIRWISE_NODES), plan


def test_rewards_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.rewards_report(spark, sf0001))
    scans = [line for line in plan.splitlines() if "payment.parquet" in line]
    assert scans and all("PushedFilters: [IsNotNull(payment_date)" in s for s in scans)
    assert all("ReadSchema: struct<payment_id:bigint,customer_id:bigint,amount" in s
               for s in scans)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.stock_by_film_store(spark, sf0001))
    rental_scans = [line for line in plan.splitlines() if "rental.parquet" in line]
    assert rental_scans
    for scan in rental_scans:
        schema = scan.split("ReadSchema: struct<", 1)[1]
        assert "inventory_id" in schema and "return_date" in schema
        assert not any(c in schema for c in ("customer_id", "staff_id", "last_update",
                                             "rental_date"))
        assert "PushedFilters: [IsNull(return_date)" in scan
