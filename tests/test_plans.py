"""Plan properties of the jobs: no cartesian products, no Python evaluation,
no whole-table single-partition steps, and filters and pruning at the scan."""

import contextlib
import io

import pytest

from tillroll.plans import analytics, estimates, ingest, operator_jobs, quality, reports
from tests.compare import assert_same_rows, rows_of_spark

# Jobs that only build a plan (the writing runners are left out).
READ_ONLY_JOBS = (
    [getattr(reports, n) for n in dir(reports) if n.startswith("run_")]
    + [getattr(quality, n) for n in dir(quality)
       if n.startswith("run_") and n not in ("run_orphan_order_lines", "run_dedupe_order_lines")]
    + [getattr(analytics, n) for n in dir(analytics)
       if n.startswith("run_") and n != "run_delivered_volume_report_lines"]
    + [getattr(estimates, n) for n in dir(estimates) if n.startswith("run_")]
    + [getattr(ingest, n) for n in ("run_ingest_reject_counts", "run_landing_file_summary",
                                     "run_scan_orders_permissive", "run_scan_products_permissive")]
    + [getattr(operator_jobs, n) for n in ("project_columns", "join_inner", "join_cross_filter",
                                           "agg_count_distinct", "window_top_per_group", "array_explode")]
)
# Jobs whose last step numbers the k rows of a top-k report in one partition.
TOP_K_JOBS = {"run_top_k_customers_by_spend", "run_top_k_products_by_quantity",
              "run_approx_top_products_by_quantity"}


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_shape(spark, sf_tiny, job):
    plan = plan_text(job(spark, sf_tiny))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned
    if job.__name__ not in TOP_K_JOBS:
        assert "SinglePartition" not in plan


def test_period_filter_reaches_scan(spark, sf_tiny):
    plan = plan_text(reports.run_delivered_spend_stats(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(order_date), EqualTo(status,delivered)," in plan
    assert "GreaterThanOrEqual(order_date,2018-01-01)" in plan
    assert "LessThanOrEqual(order_date,2018-06-30)" in plan


def test_scan_reads_only_used_columns(spark, sf_tiny):
    plan = plan_text(reports.run_delivered_volume_by_customer(spark, sf_tiny))
    assert "ReadSchema: struct<customer_id:bigint,number_of_products:int,status:string>" in plan


def test_distinct_count_is_two_level(spark, sf_tiny):
    plan = plan_text(reports.run_order_profile_by_customer(spark, sf_tiny))
    assert plan.count("Exchange") >= 2
    assert "partial_count(distinct" in plan


def test_no_window_over_raw_lines_for_favourites(spark, sf_tiny):
    plan = plan_text(reports.run_favorite_product_by_customer(spark, sf_tiny))
    assert "Window" not in plan


SHUFFLE_JOIN_JOBS = [reports.run_daily_spend_by_customer, reports.run_delivered_spend_stats,
                     reports.run_favorite_product_by_customer, reports.run_order_status_history,
                     analytics.run_running_quantity_by_customer_product, analytics.run_product_rank_by_customer,
                     analytics.run_product_co_purchase_counts, analytics.run_first_orders_per_customer,
                     quality.run_customers_without_orders]


@pytest.mark.parametrize("job", SHUFFLE_JOIN_JOBS, ids=[j.__name__ for j in SHUFFLE_JOIN_JOBS])
def test_same_result_with_shuffle_joins(spark, sf_tiny, job):
    """Dimensions too large to broadcast are shuffle-joined with the same result."""
    expected = rows_of_spark(job(spark, sf_tiny))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = job(spark, sf_tiny)
        if job is not analytics.run_product_co_purchase_counts:
            # That job broadcasts its set of large orders only after proving it small.
            assert "BroadcastHashJoin" not in plan_text(df, "simple")
        assert_same_rows(rows_of_spark(df), expected)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
