"""Price periods, amounts at the valid price, customer identities and the sales cube."""

import datetime as dt

import pytest

from tillroll.plans import identities as I
from tillroll.plans import prices as P
from tillroll.plans import sales_cube as C
from tillroll.plans.analytics import run_product_type_revenue
from tillroll.plans.upserts import run_upsert_products_from_feed
from tillroll.sources.feed import accepted, parse_strict
from tillroll.sources.schemas import CHECKOUT_LINES, CUSTOMERS, LANDING_LINES, ORDER_LINES, PRODUCTS, SHIPMENTS
from tillroll.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

CASES = [(P.run_product_price_history, P.PRODUCT_PRICE_HISTORY_SQL),
         (P.run_checkout_amounts_at_valid_price, P.CHECKOUT_AMOUNTS_AT_VALID_PRICE_SQL),
         (C.run_sales_cube_by_month_type_city, C.SALES_CUBE_BY_MONTH_TYPE_CITY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sample_dir, job, sql):
    expected = rows_of_duck(duck_connection(sample_dir), sql)
    assert expected
    assert_same_rows(rows_of_spark(job(spark, sample_dir)), expected)


def at(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def made_up_feed(spark, feed, rows):
    return spark.createDataFrame([(f"incoming/{feed}/{n}.tsv", n, feed, when, line) for n, (when, line) in enumerate(rows)],
                                 LANDING_LINES)


@pytest.fixture(scope="module")
def history(spark):
    products = spark.createDataFrame([(1, "A", 5.0, 1), (1, "A", 7.0, 1), (1, "A", None, 1), (2, "B", None, 1), (3, "C", 2.0, 1)], PRODUCTS)
    feed = made_up_feed(spark, "products", [
        (at(1), "1\tA\t7\t1"), (at(2), "1\tA\t8\t1"), (at(2), "1\tA\t9\t1"), (at(2, 5), "1\tA\t9\t1"), (at(3), "1\tA\t9\t1"),
        (at(4), "1\tA\tNaN\t1"), (at(5), "1\tA\tNaN\t1"), (at(6), "1\tA\t7\t1"), (at(7), "1\tA\tbad\t1"), (at(3), "2\tB\t4\t1")])
    return P.product_price_history(products, feed).cache()


def test_periods_of_changing_prices(history):
    found = sorted(((r.id, str(r.price), r.valid_from, r.valid_to) for r in history.collect()), key=str)
    assert found == sorted([(1, "7.0", None, at(2)), (1, "9.0", at(2), at(4)), (1, "nan", at(4), at(6)), (1, "7.0", at(6), None),
                            (2, "4.0", at(3), None), (3, "2.0", None, None)], key=str)


def test_later_changes_leave_lines_alone(spark, history):
    lines = [(1, 1, 1, 2, at(1, 23), "x", at(9)), (1, 2, 1, 2, at(2), "x", at(9)), (1, 3, 1, None, at(8), "x", at(9)),
             (1, 4, 2, 1, at(2), "x", at(9)), (1, 5, None, 1, at(2), "x", at(9)), (1, 6, 3, 1, None, "x", at(9)),
             (1, 7, 9, 1, at(2), "x", at(9)), (1, 1, 1, 2, at(1, 23), "x", at(9))]
    found = sorted((r.order_id, r.price, r.amount) for r in P.amounts_at_valid_price(
        spark.createDataFrame(lines, CHECKOUT_LINES), history).collect())
    assert found == [(1, 7.0, 14.0), (1, 7.0, 14.0), (2, 9.0, 18.0), (3, 7.0, None), (4, None, None), (5, None, None),
                     (6, None, None), (7, None, None)]


def test_last_period_has_the_merged_price(spark, sf_small):
    t = Tables(spark, sf_small)
    fed = {r.id for r in accepted(parse_strict(t.landing, "products")).select("id").distinct().collect()}
    last = {r.id: r.price for r in P.run_product_price_history(spark, sf_small).where("valid_to is null").collect()}
    merged = {r.id: r.price for r in run_upsert_products_from_feed(spark, sf_small).collect()}
    assert fed and all(str(last[i]) == str(merged[i]) for i in fed)


def people(emails):
    """Ids of one person by repeated merging of groups."""
    group = {i: {i} for i, _ in emails}
    owner = {}
    for i, email in emails:
        key = (email or "").strip().lower()
        if key:
            merged = group[i] | group[owner.setdefault(key, i)]
            group |= dict.fromkeys(merged, merged)
    return {(i, min(g), len(g)) for i, g in group.items()}


def test_identities_chain_over_emails(spark, sample_dir):
    t = Tables(spark, sample_dir)
    rows = t.customers.select("id", "email").collect() + accepted(parse_strict(t.landing, "customers")).select("id", "email").collect()
    found = I.run_resolve_customer_identities(spark, sample_dir).collect()
    assert len(found) == len({r.id for r in found}) and {tuple(r) for r in found} == people([tuple(r) for r in rows])


def test_long_chains_and_shared_emails(spark):
    chain = [(i, f"{i // 2}@chain") for i in range(1, 60)] + [(i, f" {(i + 1) // 2}@CHAIN\t") for i in range(1, 60)]  # made up
    rows = chain + [(i, "shared@x") for i in range(100, 400)] + [(500, None), (501, "  "), (502, "")]
    customers = spark.createDataFrame([(i, "n", e, None, None) for i, e in rows], CUSTOMERS).repartition(5)
    feed = made_up_feed(spark, "customers", [(at(1), "500\tn\tSHARED@x\t2019-01-05\tactive"), (at(1), "7000\tn\tnew@x\t2019-01-05\tactive")])
    found = {tuple(r) for r in I.resolve_customer_identities(customers, feed).collect()}
    assert found == people([*rows, (500, "shared@x"), (7000, "new@x")])
    assert (59, 1, 59) in found and (500, 100, 301) in found and (501, 501, 1) in found


def test_cube_keeps_nulls_and_subtotals_apart(spark, sf_small):
    day = dt.date(2019, 5, 9)
    lines = [(1, 10, 1, 2, day, "delivered"), (1, 11, 1, 1, None, "delivered"), (2, 10, 2, 1, day, "delivered"), (2, 10, 1, 1, day, "x")]
    products = [(1, "Phone", 10.0, 1), (2, "cable", None, 1), (2, "cable", None, 1)]
    shipped = [(10, None, None, None, "A", " Rome "), (10, None, None, None, "A", "oslo")]
    rows = {tuple(r) for r in C.sales_cube(spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame(products, PRODUCTS),
                                           spark.createDataFrame(shipped, SHIPMENTS)).collect()}
    may = dt.date(2019, 5, 1)
    assert (None, None, None, True, True, True, 4, 2, 5, 30.0) in rows  # the grand total
    assert (None, None, None, False, True, True, 1, 1, 1, 10.0) in rows  # lines without a date
    assert (may, None, "oslo", False, False, False, 2, 1, 2, None) in rows  # cables have no type and no price
    assert len({r[3:6] for r in rows}) == 8
    cube = C.run_sales_cube_by_month_type_city(spark, sf_small).where("all_months and all_cities and not all_types")
    assert_same_rows(rows_of_spark(cube.select("type", "lines", "quantity", "revenue")), rows_of_spark(run_product_type_revenue(spark, sf_small)))
