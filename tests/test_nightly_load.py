"""Loading the feed day by day into four tables that change together."""

import datetime as dt

import pytest

from tillroll.plans import nightly_load as N
from tillroll.plans import upserts as U
from tillroll.sources.schemas import CUSTOMERS, LANDING_LINES, ORDER_LINES, PRODUCTS, SHIPMENTS
from tillroll.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_and_tables(spark, data_root, tmp_path, folder):
    data_dir = f"{data_root}/{folder}"
    report = rows_of_spark(N.run_nightly_feed_load(spark, data_dir, root=str(tmp_path)))
    assert_same_rows(report, rows_of_duck(duck_connection(data_dir), N.NIGHTLY_FEED_LOAD_SQL))
    t, tables = Tables(spark, data_dir), N.NightlyTables(spark, str(tmp_path))
    for feed, merged in (("customers", U.upsert_customers_from_feed(t.customers, t.landing)),
                         ("products", U.upsert_products_from_feed(t.products, t.landing)),
                         ("orders_info", U.upsert_shipments_from_feed(t.shipments, t.landing))):
        assert_same_rows(rows_of_spark(tables.table(feed)), rows_of_spark(merged))
    assert tables.load_new_days(t.landing) == []  # every day was loaded


@pytest.fixture
def feed(spark):
    """Made-up feed lines of three days; the second day has no line of the products feed."""
    lines = [(1, "customers", "1\tAnn\ta@x\t2019-01-05\tactive"), (1, "customers", "2\tBob\tb@x\t2019-01-05\tactive"),
             (1, "products", "7\tPhone\t5.0\t1"), (1, "products", "7\tPhone\tinf\t1"),
             (2, "customers", "1\tAnna\ta@x\t2019-01-05\tactive"), (2, "orders", "1\t10\t7\t2\t2020-01-02\tdelivered"),
             (2, "orders_info", "10\t2020-01-02"), (2, "orders_info", ""), (2, "orders_info", "x\t2020-01-02"),
             (3, "products", "7\tPhone\t6.0\t1"), (3, "orders_info", "10\t2020-01-03")]
    return spark.createDataFrame([(f"incoming/{feed}/{day}/a.tsv", n, feed, dt.datetime(2020, 1, day, 23, 59, 59), line)
                                  for n, (day, feed, line) in enumerate(lines)], LANDING_LINES)


@pytest.fixture
def tables(spark, tmp_path):
    start = {"customers": [(1, "A", None, None, None), (1, "A", None, None, None), (5, "E", None, None, None)],
             "products": [], "orders": [(1, 1, 1, 1, None, "x")], "orders_info": []}
    schemas = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDER_LINES, "orders_info": SHIPMENTS}
    made = N.NightlyTables(spark, str(tmp_path))
    made.start({feed: spark.createDataFrame(rows, schemas[feed]) for feed, rows in start.items()})
    return made


EXPECTED = {(1, "customers", 2, 2, 3), (1, "products", 2, 1, 1), (2, "customers", 1, 1, 3), (2, "orders", 1, 1, 2),
            (2, "orders_info", 3, 1, 1), (3, "products", 1, 1, 1), (3, "orders_info", 1, 1, 1)}


def result(tables):
    return {(r.load_date.day, *r[1:]) for r in tables.report().collect()}


def test_days_go_on_from_the_one_before(tables, feed):
    assert tables.load_new_days(feed.where("received_at < '2020-01-02'")) == [dt.date(2020, 1, 1)]
    assert {r.name for r in tables.table("customers").collect()} == {"Ann", "Bob", "E"}
    assert tables.load_new_days(feed) == [dt.date(2020, 1, 2), dt.date(2020, 1, 3)]
    assert result(tables) == EXPECTED
    assert {r.name for r in tables.table("customers").collect()} == {"Anna", "Bob", "E"}
    assert [r.price for r in tables.table("products").collect()] == [6.0]
    assert tables.table("orders").count() == 2
    assert sorted(r.reason for r in tables.quarantine().collect()) == ["blank", "no id", "type"]
    assert tables.load([dt.date(2020, 1, 2)], feed) == [] and result(tables) == EXPECTED


def test_a_stopped_load_is_invisible_and_done_again(tables, feed, monkeypatch):
    tables.load([dt.date(2020, 1, 1)], feed)
    before = {name: sorted(map(str, tables.table(name).collect())) for name in N.FEEDS}
    tables.stage([dt.date(2020, 1, 2)], feed)  # stops after writing its records

    def stop(rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(tables, "_finish", stop)  # stops just before it would become visible
        tables.load([dt.date(2020, 1, 2)], feed)
    assert {name: sorted(map(str, tables.table(name).collect())) for name in N.FEEDS} == before
    assert tables.load_new_days(feed) == [dt.date(2020, 1, 2), dt.date(2020, 1, 3)]
    assert result(tables) == EXPECTED


def test_a_stop_between_two_days_keeps_the_first(tables, feed, monkeypatch):
    finish, done = tables._finish, []

    def stop_at_second(rows):
        if done:
            raise RuntimeError("stopped")
        done.append(rows)
        finish(rows)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(tables, "_finish", stop_at_second)
        tables.load_new_days(feed)
    assert {r[0] for r in result(tables)} == {1}
    assert tables.load_new_days(feed) == [dt.date(2020, 1, 2), dt.date(2020, 1, 3)] and result(tables) == EXPECTED


def test_a_stopped_start_is_done_again(spark, tmp_path, monkeypatch):
    tables = N.NightlyTables(spark, str(tmp_path))
    empty = {feed: spark.createDataFrame([], schema) for feed, schema in N.FEEDS.items()}
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(tables, "_finish", lambda rows: (_ for _ in ()).throw(RuntimeError("stopped")))
        tables.start(empty)
    tables.start(empty)
    tables.start({})  # started already: nothing happens
    assert tables.table("orders").count() == 0 and tables.report().count() == 0
