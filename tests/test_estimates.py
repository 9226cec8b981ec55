"""Approximate reports against exact answers and their stated error bounds."""

import math

from tillroll.plans import estimates as E
from tests.compare import duck_connection


def _within(estimate, exact, tolerance=0.05, hard=0.15):
    allowed = max(tolerance * exact, 1 if exact < 20 else 0)
    return abs(estimate - exact) <= allowed, abs(estimate - exact) <= max(hard * exact, allowed)


def test_distinct_products_by_customer(spark, sample_dir):
    got = {r[0]: r[1] for r in E.run_approx_distinct_products_by_customer(spark, sample_dir).collect()}
    exact = dict(duck_connection(sample_dir).execute(
        "SELECT customer_id, COUNT(DISTINCT product_id) FROM order_lines "
        "WHERE customer_id IS NOT NULL GROUP BY customer_id").fetchall())
    assert got.keys() == exact.keys()
    checks = [_within(got[k], exact[k]) for k in exact]
    assert sum(not soft for soft, _ in checks) <= 0.001 * len(checks)
    assert all(hard for _, hard in checks)


def test_daily_distinct_customers(spark, sample_dir):
    got = {r[0]: (r[1], r[2]) for r in E.run_approx_daily_distinct_customers(spark, sample_dir).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_connection(sample_dir).execute(
        "SELECT order_date, COUNT(DISTINCT customer_id), COUNT(*) FROM order_lines GROUP BY order_date").fetchall()}
    assert got.keys() == exact.keys()
    assert all(got[k][1] == exact[k][1] for k in exact)
    checks = [_within(got[k][0], exact[k][0]) for k in exact]
    assert sum(not soft for soft, _ in checks) <= 0.001 * len(checks)
    assert all(hard for _, hard in checks)


def test_median_amount_rank(spark, sample_dir):
    got = {r[0]: (r[1], r[2]) for r in E.run_approx_median_amount_by_customer(spark, sample_dir).collect()}
    rows = duck_connection(sample_dir).execute(
        "SELECT o.customer_id, list(o.number_of_products * p.price ORDER BY o.number_of_products * p.price) "
        "FROM order_lines o JOIN catalog_products p ON o.product_id = p.id "
        "WHERE o.customer_id IS NOT NULL AND o.number_of_products IS NOT NULL AND p.price IS NOT NULL "
        "GROUP BY o.customer_id").fetchall()
    assert len(got) == len(rows)
    for customer, values in rows:
        n = len(values)
        lines, median = got[customer]
        assert lines == n
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, median, rel_tol=1e-12)]
        assert ranks and any(abs(r - target) <= slack for r in ranks), (customer, median)


def test_top_products_bound(spark, sample_dir):
    got = E.run_approx_top_products_by_quantity(spark, sample_dir).collect()
    exact = dict(duck_connection(sample_dir).execute(
        "SELECT product_id, SUM(number_of_products) FROM order_lines WHERE status = 'delivered' "
        "AND product_id IS NOT NULL AND number_of_products IS NOT NULL GROUP BY product_id").fetchall())
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(got) == min(10, len(exact))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert len({r["product_id"] for r in got}) == len(got)
    for r in got:
        assert abs(r["quantity"] - exact[r["product_id"]]) <= 0.001 * total
        assert exact[r["product_id"]] >= tenth - 0.001 * total


def test_all_null_products_estimate_zero(spark):
    lines = spark.createDataFrame([(1, 10, None), (1, 11, None), (2, 12, 5)],
                                  "customer_id bigint, order_id bigint, product_id bigint")
    got = {r[0]: r[1] for r in E.approx_distinct_products_by_customer(lines).collect()}
    assert got == {1: 0, 2: 1}
