"""Erasing deleted customers."""

import datetime as dt

import pytest

from tillroll.plans import erasure as E
from tillroll.sources.schemas import CHECKOUT_LINES, CUSTOMERS, LANDING_LINES, ORDER_LINES
from tillroll.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark


def test_matches_sql_and_keeps_sales(spark, sample_dir, tmp_path):
    report = rows_of_spark(E.run_erase_deleted_customers(spark, sample_dir, root=str(tmp_path)))
    expected = rows_of_duck(duck_connection(sample_dir), E.ERASE_DELETED_CUSTOMERS_SQL)
    assert expected
    assert_same_rows(report, expected)
    t, after = Tables(spark, sample_dir), Tables(spark, str(tmp_path))
    rest = [c for c in ORDER_LINES.fieldNames() if c != "customer_id"]
    assert after.order_lines.select(rest).exceptAll(t.order_lines.select(rest)).isEmpty()
    assert after.order_lines.count() == t.order_lines.count() and after.checkout.count() == t.checkout.count()


def test_made_up_tables(spark, tmp_path):
    customers = [(1, "A", None, None, "active"), (1, "A", None, None, " DELETED\t"), (12, "B", None, None, "active"), (3, "C", None, None, None)]
    lines = ["1\tAnn", "12\tBob", "0001", "x1y", "1.5 and 12", "21\t11", "", "12 1 1"]  # made up
    at = dt.datetime(2020, 1, 1)
    tables = {
        "shop_customers": spark.createDataFrame(customers, CUSTOMERS),
        "order_lines": spark.createDataFrame([(1, 1, 1, 5, None, "x"), (12, 1, 1, 5, None, "x"), (None, 1, 1, 5, None, "x")], ORDER_LINES),
        "checkout_lines": spark.createDataFrame([(1, 1, 1, 5, at, "x", at)] * 2, CHECKOUT_LINES),
        "landing_lines": spark.createDataFrame([("f", n, "any", at, line) for n, line in enumerate(lines)], LANDING_LINES)}
    assert [tuple(r) for r in E.erase_customers(tables, str(tmp_path)).collect()] == [(1, 2, 1, 2, 4)]
    after = Tables(spark, str(tmp_path))
    assert sorted(r.id for r in after.customers.collect()) == [3, 12]
    assert sorted(str(r.customer_id) for r in after.order_lines.collect()) == ["12", "None", "None"]
    assert sorted(r.line for r in after.landing.collect()) == ["", "0001", "12\tBob", "21\t11"]
    with pytest.raises(ValueError, match="shop_customers"):
        E.check_erased(spark.createDataFrame([(1,)], "id long"), tables)
