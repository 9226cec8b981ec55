"""Results with one customer holding a third of all order lines, when adaptive
execution splits the hot join partitions."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tillroll.plans import analytics as A
from tillroll.plans import operator_jobs as O
from tillroll.plans import reports as R
from tillroll.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

HOT_CUSTOMER = 7000000042


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_small, tmp_path_factory):
    """sf0.01 tables with a third of the order lines moved to one customer (made up for the test)."""
    out = tmp_path_factory.mktemp("skewed")
    t = Tables(spark, sf_small)
    lines = t.order_lines.withColumn(
        "customer_id", F.when(F.xxhash64("order_id") % 3 == 0, F.lit(HOT_CUSTOMER)).otherwise(F.col("customer_id")))
    lines.repartition(8).write.parquet(str(out / "order_lines.parquet"))
    for name, df in (("shop_customers", t.customers), ("catalog_products", t.products),
                     ("order_shipments", t.shipments), ("landing_lines", t.landing), ("checkout_lines", t.checkout)):
        df.write.parquet(str(out / f"{name}.parquet"))
    return str(out)


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.files.maxPartitionBytes": "64KB",
}

CASES = [
    (R.run_daily_spend_by_customer, R.DAILY_SPEND_BY_CUSTOMER_SQL),
    (R.run_favorite_product_by_customer, R.FAVORITE_PRODUCT_BY_CUSTOMER_SQL),
    (A.run_running_quantity_by_customer_product, A.RUNNING_QUANTITY_BY_CUSTOMER_PRODUCT_SQL),
    (A.run_product_rank_by_customer, A.PRODUCT_RANK_BY_CUSTOMER_SQL),
    (A.run_first_orders_per_customer, A.FIRST_ORDERS_PER_CUSTOMER_SQL),
    (A.run_customer_lifetime_summary, A.CUSTOMER_LIFETIME_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_customer(spark, skewed_dir, job, sql):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        df = job(spark, skewed_dir)
        got = rows_of_spark(df)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            df.explain()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert_same_rows(got, rows_of_duck(duck_connection(skewed_dir), sql))
    assert "BroadcastHashJoin" not in plan.getvalue()


@pytest.mark.parametrize("job,sql", [(O.join_inner, O.JOIN_INNER_SQL),
                                     (R.run_delivered_lines_in_period, R.DELIVERED_LINES_IN_PERIOD_SQL)],
                         ids=["join_inner", "delivered_lines_in_period"])
def test_hot_join_is_split(spark, skewed_dir, job, sql):
    """A join keyed by customer alone splits the hot customer's partition."""
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        df = job(spark, skewed_dir)
        got = rows_of_spark(df)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            df.explain()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan.getvalue()
    assert_same_rows(got, rows_of_duck(duck_connection(skewed_dir), sql))
