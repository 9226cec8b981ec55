"""Large tables need no more memory per task than small ones."""

from pyspark.sql import functions as F

from tillroll.operators import enrich
from tillroll.plans import analytics, operator_jobs, quality, sales_cube
from tillroll.sources.tables import Tables
from tests.test_plans import plan_text


def largest_part(df):
    """Rows in the largest partition of ``df``."""
    return df.groupBy(F.spark_partition_id().alias("part")).count().agg(F.max("count")).first()[0]


def test_sales_cube_shuffles_no_row_once_for_each_subset(spark, sf_tiny):
    assert "Expand" not in plan_text(sales_cube.run_sales_cube_by_month_type_city(spark, sf_tiny))


def test_orphans_are_found_without_sorting_lines(spark, sf_tiny, monkeypatch):
    t = Tables(spark, sf_tiny)
    expected = sorted(map(str, quality.orphan_order_lines(t.order_lines, t.customers, t.products).collect()))
    bounded = enrich.broadcast_if_bounded
    monkeypatch.setattr(quality, "broadcast_if_bounded", lambda df: bounded(df, max_rows=0), raising=False)
    orphans = quality.orphan_order_lines(t.order_lines, t.customers, t.products)
    assert "ShuffledHashJoin" in plan_text(orphans)
    assert sorted(map(str, orphans.collect())) == expected


def test_large_dimensions_are_hashed_not_sorted(spark, sf_tiny, monkeypatch):
    bounded = enrich.broadcast_if_bounded
    monkeypatch.setattr(operator_jobs, "broadcast_if_bounded", lambda df: bounded(df, max_rows=0))
    plan = plan_text(operator_jobs.join_broadcast_star(spark, sf_tiny))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_distinct_lines_are_found_in_bounded_parts(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(enrich, "MAX_PART_ROWS", 100, raising=False)
    assert largest_part(quality.dedupe_order_lines(Tables(spark, sf_tiny).order_lines)) < 200


def test_spend_is_summed_in_bounded_parts(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(enrich, "MAX_PART_ROWS", 100, raising=False)
    t = Tables(spark, sf_tiny)
    assert largest_part(analytics.spend_by_customer_product_id(t.order_lines, t.products)) < 200
