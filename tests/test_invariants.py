"""Relations that must hold between reports, whatever the data."""

import math

from pyspark.sql import functions as F

from tillroll.plans import analytics as A
from tillroll.plans import ingest as I
from tillroll.plans import reports as R
from tillroll.sources.feed import STRICT_FEEDS, parse_strict
from tillroll.sources.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_spend_reports_share_a_grand_total(spark, sample_dir):
    t = Tables(spark, sample_dir)
    by_day = _total(R.daily_spend_by_customer(t.customers, t.order_lines, t.products), "total_price")
    by_product = _total(R.spend_by_customer_product(t.customers, t.order_lines, t.products), "total_price")
    assert math.isclose(by_day, by_product, rel_tol=1e-9)


def test_size_and_profile_share_sums(spark, sample_dir):
    lines = Tables(spark, sample_dir).order_lines
    sizes = {r[0]: r[1] for r in R.avg_order_size_by_customer(lines).select("customer_id", "sum_num_of_product").collect()}
    profile = {r[0]: r[1] for r in R.order_profile_by_customer(lines).select("customer_id", "sum_num_of_product").collect()}
    assert sizes == profile


def test_never_ordered_products_are_not_on_lines(spark, sample_dir):
    t = Tables(spark, sample_dir)
    lines = t.order_lines
    never = R.products_never_ordered(t.products, lines)
    assert never.count() > 0
    assert never.join(lines.select(F.col("product_id").alias("id")), "id").count() == 0


def test_status_history_has_two_rows_per_match(spark, sample_dir):
    t = Tables(spark, sample_dir)
    history = R.order_status_history(t.order_lines, t.customers, t.shipments)
    johns = t.customers.where(F.col("name") == "John").select(F.col("id").alias("customer_id"))
    matches = (t.order_lines.where(F.col("status") == "delivered").join(johns, "customer_id")
               .join(t.shipments.withColumnRenamed("id", "order_id"), "order_id").count())
    assert history.count() == 2 * matches
    assert history.where(F.col("status") == "transfer").count() == matches


def test_accepted_and_rejected_add_up(spark, sample_dir):
    landing = Tables(spark, sample_dir).landing
    counts = {r["feed"]: r for r in I.ingest_reject_counts(landing).collect()}
    for feed in STRICT_FEEDS:
        parsed = parse_strict(landing, feed)
        total = landing.where(F.col("feed") == feed).count()
        row = counts[feed]
        assert row["accepted"] + row["rejected_type"] + row["rejected_arity"] == total == parsed.count()
        assert I.ingest_strict(landing, feed).count() == row["accepted"]


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    t = Tables(spark, sf_small)
    shuffled = t.order_lines.repartition(13, "order_date")
    assert_same_rows(rows_of_spark(A.order_totals(shuffled, t.products)),
                     rows_of_spark(A.order_totals(t.order_lines, t.products)))
    assert_same_rows(rows_of_spark(R.favorite_product_by_customer(shuffled, t.customers, t.products)),
                     rows_of_spark(R.favorite_product_by_customer(t.order_lines, t.customers, t.products)))


def test_normalized_status_ignores_case_and_padding(spark, sf_small):
    lines = Tables(spark, sf_small).order_lines
    varied = lines.withColumn("status", F.concat(F.lit("  "), F.upper("status"), F.lit("\t")))
    assert_same_rows(rows_of_spark(A.delivered_volume_normalized_status(varied)),
                     rows_of_spark(A.delivered_volume_normalized_status(lines)))
