"""The reports on a small hand-made data set with known answers.

The rows are made up for the test: namesake customers, a customer without
orders, a product exactly on the discount threshold, products never ordered,
a zero quantity, an unknown product that ranks first, an unknown customer,
the first and last day of the period and the day after, and a delivered
order without shipment milestones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import analytics as A
from tillroll.plans import reports as R
from tillroll.sources.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS, SHIPMENTS

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    customers = spark.createDataFrame([
        (1, "John", "john@example.com", D(2017, 3, 1), "active"),
        (2, "Mara", "mara@example.com", D(2017, 5, 10), "active"),
        (3, "John", "john2@example.com", D(2017, 11, 15), "blocked"),
        (4, "Noor", "noor@example.com", D(2018, 2, 1), "active"),
    ], CUSTOMERS)
    products = spark.createDataFrame([
        (1, "Zen Phone X", 60000.0, 10), (2, "Zen Tab Air", 50000.0, 5), (3, "Zen Book Pro", 120000.0, 3),
        (4, "Home Pod", 20000.0, 7), (5, "Air Buds", 10000.0, 20), (6, "Cable", 1000.0, 50),
    ], PRODUCTS)
    lines = spark.createDataFrame([
        (1, 101, 1, 2, D(2018, 1, 1), "delivered"), (1, 102, 1, 2, D(2018, 6, 30), "delivered"),
        (1, 103, 2, 4, D(2018, 7, 1), "delivered"), (2, 104, 5, 0, D(2018, 3, 5), "canceled"),
        (2, 105, 5, 5, D(2018, 3, 5), "delivered"), (2, 106, 99, 9, D(2018, 4, 1), "delivered"),
        (3, 107, 1, 1, D(2018, 1, 1), "delivered"), (3, 108, 3, 2, D(2017, 12, 31), "canceled"),
        (9, 109, 2, 1, D(2018, 2, 2), "canceled"),
    ], ORDER_LINES)
    shipments = spark.createDataFrame([
        (101, D(2018, 1, 2), D(2018, 1, 4), D(2018, 1, 7), "Aston", "Brill"),
        (102, D(2018, 7, 1), D(2018, 7, 2), None, "Aston", "Brill"),
        (105, D(2018, 3, 6), D(2018, 3, 7), D(2018, 3, 9), "Aston", "Crewe"),
        (107, D(2018, 1, 3), D(2018, 1, 3), D(2018, 1, 5), "Brill", "Derby"),
        (108, D(2018, 1, 1), D(2018, 1, 2), D(2018, 1, 3), "Brill", "Derby"),
    ], SHIPMENTS)
    return customers, products, lines, shipments


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_delivered_volume(golden):
    _, _, lines, _ = golden
    assert rows(R.delivered_volume_by_customer(lines)) == [(1, 8, 3), (2, 14, 2), (3, 1, 1)]


def test_products_never_ordered(golden):
    _, products, lines, _ = golden
    assert rows(R.products_never_ordered(products, lines)) == [(4, "Home Pod"), (6, "Cable")]


def test_daily_spend(golden):
    customers, products, lines, _ = golden
    assert rows(R.daily_spend_by_customer(customers, lines, products)) == [
        ("John", D(2017, 12, 31), 240000.0), ("John", D(2018, 1, 1), 180000.0),
        ("John", D(2018, 6, 30), 120000.0), ("John", D(2018, 7, 1), 200000.0), ("Mara", D(2018, 3, 5), 50000.0)]


def test_spend_by_names(golden):
    customers, products, lines, _ = golden
    assert rows(R.spend_by_customer_product(customers, lines, products)) == [
        ("John", "Zen Book Pro", 240000.0), ("John", "Zen Phone X", 300000.0),
        ("John", "Zen Tab Air", 200000.0), ("Mara", "Air Buds", 50000.0)]


def test_order_size_and_profile(golden):
    _, _, lines, _ = golden
    avg = {r[0]: tuple(r[1:]) for r in R.avg_order_size_by_customer(lines).collect()}
    assert avg[1] == (8, 3, pytest.approx(8 / 3)) and avg[2] == (14, 3, pytest.approx(14 / 3))
    assert avg[3] == (3, 2, 1.5) and avg[9] == (1, 1, 1.0)
    assert rows(R.order_profile_by_customer(lines)) == [(1, 2, 4, 2, 8), (2, 2, 9, 0, 14), (3, 2, 2, 1, 3),
                                                       (9, 1, 1, 1, 1)]


def test_discount_and_type(golden):
    _, products, _, _ = golden
    got = {r["name"]: (r["new_price"], r["type"]) for r in R.product_discount_and_type(products).collect()}
    assert got == {"Zen Phone X": (54000.0, "phone"), "Zen Tab Air": (None, "tablet"),
                   "Zen Book Pro": (108000.0, "pc"), "Home Pod": (None, "smart pod"),
                   "Air Buds": (None, "headphones"), "Cable": (None, None)}


def test_period_lines_and_stats(golden):
    customers, products, lines, _ = golden
    assert rows(R.delivered_lines_in_period(lines, customers, products)) == [
        ("john2@example.com", "Zen Phone X", D(2018, 1, 1), 1), ("john@example.com", "Zen Phone X", D(2018, 1, 1), 2),
        ("john@example.com", "Zen Phone X", D(2018, 6, 30), 2), ("mara@example.com", "Air Buds", D(2018, 3, 5), 5)]
    assert rows(R.delivered_spend_stats(lines, customers, products)) == [
        ("John", "Zen Phone X", 300000.0, 120000.0, 60000.0, 100000.0, 2),
        ("Mara", "Air Buds", 50000.0, 50000.0, 50000.0, 50000.0, 5)]
    ends = rows(R.delivered_spend_stats(lines, customers, products, end=D(2018, 7, 1)))
    assert ("John", "Zen Tab Air", 200000.0, 200000.0, 200000.0, 200000.0, 4) in ends


def test_favorites_keep_ties_and_drop_unknown_products(golden):
    customers, products, lines, _ = golden
    assert rows(R.favorite_product_by_customer(lines, customers, products)) == [
        ("John", "Zen Book Pro"), ("John", "Zen Phone X"), ("John", "Zen Tab Air")]


def test_status_history(golden):
    customers, _, lines, shipments = golden
    assert rows(R.order_status_history(lines, customers, shipments)) == sorted([
        ("John", D(2018, 1, 2), D(2018, 1, 4), "transfer"), ("John", D(2018, 1, 4), D(2018, 1, 7), "delivered"),
        ("John", D(2018, 7, 1), D(2018, 7, 2), "transfer"), ("John", D(2018, 7, 2), None, "delivered"),
        ("John", D(2018, 1, 3), D(2018, 1, 3), "transfer"), ("John", D(2018, 1, 3), D(2018, 1, 5), "delivered"),
    ], key=repr)


def test_volume_with_delivered_count(golden):
    _, _, lines, _ = golden
    assert rows(A.volume_with_delivered_count(lines)) == [(1, 8, 3), (2, 14, 2), (3, 3, 1), (9, 1, 0)]


def test_running_total_ties_share_a_value(spark):
    lines = spark.createDataFrame([(1, 1, 10, 1), (1, 1, 11, 2), (1, 1, 12, 2), (1, 1, 13, None), (1, 2, 14, 3)],
                                  "customer_id bigint, product_id bigint, order_id bigint, number_of_products int")
    got = {r["order_id"]: r["running_total"] for r in A.running_quantity_by_customer_product(lines).collect()}
    assert got == {10: 1, 11: 5, 12: 5, 13: None, 14: 3}


def test_rank_has_gaps_and_nulls_last(spark):
    lines = spark.createDataFrame([(1, 1, 5), (1, 2, 5), (1, 3, 2), (1, 4, None), (2, 1, None)],
                                  "customer_id bigint, product_id bigint, number_of_products int")
    got = {(r[0], r[1]): r[3] for r in A.product_rank_by_customer(lines).collect()}
    assert got == {(1, 1): 1, (1, 2): 1, (1, 3): 3, (1, 4): 4, (2, 1): 1}


def test_co_purchase_chunks_do_not_change_counts(spark):
    # Made-up baskets: one large order, repeated lines and a NULL product.
    rows = [(1, p) for p in range(1, 40)] + [(1, 5), (2, 1), (2, 2), (2, None), (3, 2), (3, 1), (3, 1), (4, 7)]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    expected = {}
    baskets = {}
    for order, product in rows:
        if product is not None:
            baskets.setdefault(order, set()).add(product)
    for products in baskets.values():
        for a in products:
            for b in products:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    for chunk in (1, 3, 1000):
        got = {(r[0], r[1]): r[2] for r in A.product_co_purchase_counts(lines, chunk_products=chunk).collect()}
        assert got == expected


def test_hot_group_paths_agree_with_windows(spark, sf_small):
    """Forcing every group onto the hot path gives the plain window's results."""
    from tillroll.operators.ranking import rank_descending, running_total_with_ties
    from tillroll.sources.tables import Tables
    from tests.compare import assert_same_rows, rows_of_spark
    lines = (Tables(spark, sf_small).order_lines
             .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .select("customer_id", "product_id", "order_id", "number_of_products"))
    groups = ["customer_id", "product_id"]
    assert_same_rows(rows_of_spark(running_total_with_ties(lines, groups, "number_of_products", hot_rows=1)),
                     rows_of_spark(running_total_with_ties(lines, groups, "number_of_products")))
    totals = R.product_totals(Tables(spark, sf_small).order_lines)
    assert_same_rows(rows_of_spark(rank_descending(totals, ["customer_id"], "total_quantity", hot_rows=1)),
                     rows_of_spark(rank_descending(totals, ["customer_id"], "total_quantity")))


def test_hot_customers_by_line_count(spark, sf_small):
    """Customers whose line count passes the bound take the hot path; results are unchanged."""
    from tillroll.operators.ranking import running_total_with_ties
    from tillroll.sources.tables import Tables
    from tests.compare import assert_same_rows, rows_of_spark
    lines = (Tables(spark, sf_small).order_lines
             .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .select("customer_id", "product_id", "order_id", "number_of_products"))
    sizes = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    groups = ["customer_id", "product_id"]
    assert_same_rows(
        rows_of_spark(running_total_with_ties(lines, groups, "number_of_products", hot_rows=50, sizes=sizes)),
        rows_of_spark(running_total_with_ties(lines, groups, "number_of_products")))
