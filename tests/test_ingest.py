"""Feed ingestion against SQL statements, plus hand-made dirty lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import ingest as I
from tillroll.sources.feed import parse_permissive, parse_strict
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

CASES = [
    (I.run_ingest_orders_strict, I.INGEST_ORDERS_STRICT_SQL),
    (I.run_ingest_customers_strict, I.INGEST_CUSTOMERS_STRICT_SQL),
    (I.run_ingest_products_strict, I.INGEST_PRODUCTS_STRICT_SQL),
    (I.run_quarantine_rejected_lines, I.QUARANTINE_REJECTED_LINES_SQL),
    (I.run_ingest_reject_counts, I.INGEST_REJECT_COUNTS_SQL),
    (I.run_landing_file_summary, I.LANDING_FILE_SUMMARY_SQL),
    (I.run_scan_orders_permissive, I.SCAN_ORDERS_PERMISSIVE_SQL),
    (I.run_scan_customers_permissive, I.SCAN_CUSTOMERS_PERMISSIVE_SQL),
    (I.run_scan_products_permissive, I.SCAN_PRODUCTS_PERMISSIVE_SQL),
    (I.run_scan_shipments_permissive, I.SCAN_SHIPMENTS_PERMISSIVE_SQL),
    (I.run_resent_feed_files, I.RESENT_FEED_FILES_SQL),
    (I.run_feed_lateness_by_file, I.FEED_LATENESS_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingestion_matches_sql(spark, sample_dir, job, sql):
    con = duck_connection(sample_dir)
    expected = rows_of_duck(con, sql)
    assert expected
    assert_same_rows(rows_of_spark(job(spark, sample_dir)), expected)


T = "\t"
# Made-up order feed lines, one per dirty case.
DIRTY_ORDER_LINES = [
    ("1" + T + "201" + T + "1" + T + "2" + T + "2018-01-05" + T + "delivered", None),
    ("x" + T + "202" + T + "1" + T + "2" + T + "2018-01-05" + T + "delivered", "type"),
    ("1" + T + "203" + T + "1" + T + "2" + T + "2018-01-05", "arity"),
    ("1" + T + "204" + T + "1" + T + "2" + T + "2018-01-05" + T + "delivered" + T + "extra", "arity"),
    ("1" + T + "205" + T + "1" + T + "2" + T + "2018-01-05" + T, None),
    ("1" + T + "206" + T + "1" + T + "2" + T + "2018-06-31" + T + "delivered", "type"),
    ("1" + T + "207" + T + "1" + T + "" + T + "2018-01-05" + T + "delivered", "type"),
    ("1" + T + "208" + T + "1" + T + "2147483648" + T + "2018-01-05" + T + "delivered", "type"),
    ("1" + T + "209" + T + "1" + T + "2" + T + "2018-1-5" + T + "delivered", None),
    ("1" + T + "210" + T + "1" + T + "2" + T + "2018-01-05" + T + "delivered" + T, "arity"),
    ("1" + T + "211" + T + "1" + T + "2" + T + "2018-01-05" + T + '"delivered"', None),
    ("", "arity"),
    (" 1" + T + "212" + T + "1" + T + "2" + T + "2018-01-05" + T + "delivered", "type"),
    ("1" + T + "213" + T + "1" + T + "2" + T + "2018-01-05 10:00" + T + "delivered", "type"),
    ("1" + T + "214" + T + "1" + T + "2" + T + "2018-01-05" + T + "delivered\r", None),
    ("1 215 1 2 2018-01-05 delivered", "arity"),
    ("+1" + T + "216" + T + "1" + T + "-1" + T + "2018-01-05" + T + "canceled", None),
]


@pytest.fixture()
def dirty_landing(spark):
    rows = [(f"incoming/orders/2019-12-01/t.tsv", i + 1, "orders", dt.datetime(2019, 12, 1, 0, 0, i), line)
            for i, (line, _) in enumerate(DIRTY_ORDER_LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, feed string, received_at timestamp, line string")


def test_strict_reasons(dirty_landing):
    got = {r["line_no"]: r["reject_reason"] for r in parse_strict(dirty_landing, "orders").collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(DIRTY_ORDER_LINES)}


def test_strict_keeps_text_exactly(dirty_landing):
    rows = {r["line_no"]: r for r in parse_strict(dirty_landing, "orders").collect()}
    assert rows[5]["status"] == ""
    assert rows[11]["status"] == '"delivered"'
    assert rows[15]["status"] == "delivered\r"
    assert rows[9]["order_date"] == dt.date(2018, 1, 5)
    assert rows[17]["customer_id"] == 1 and rows[17]["number_of_products"] == -1


def test_permissive_keeps_every_non_blank_line(dirty_landing):
    rows = {r["line_no"]: r for r in parse_permissive(dirty_landing, "orders").collect()}
    assert 12 not in rows
    assert len(rows) == len(DIRTY_ORDER_LINES) - 1
    assert rows[2]["customer_id"] is None and rows[2]["order_id"] == 202
    assert rows[3]["status"] is None
    assert rows[4]["status"] == "delivered"
    assert rows[5]["status"] is None
    assert rows[6]["order_date"] is None
    assert rows[8]["number_of_products"] is None
    assert rows[11]["status"] == "delivered"
    assert rows[15]["status"] == "delivered"
    assert rows[16]["customer_id"] is None and rows[16]["status"] is None


def test_written_ingestion_adds_up(spark, dirty_landing, tmp_path):
    path = str(tmp_path / "orders")
    I.ingest_to_table(dirty_landing, "orders", path)
    counts = {r["outcome"]: r["lines"] for r in I.outcome_counts(spark, path).collect()}
    assert counts == {"accepted": 6, "arity": 5, "type": 6}
    assert I.read_accepted(spark, path, "orders").count() == 6
    assert I.read_quarantined(spark, path, "orders").where(F.col("reason") == "type").count() == 6


def test_date_roll_over_option(spark):
    from tillroll.functions.parse import strict_date
    texts = ["2019-02-30", "2019-06-31", "2020-02-29", "2019-1-5", "2019-13-01", "2019-01-32", "2019-01-05 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(strict_date(F.col("t")), strict_date(F.col("t"), roll_over=True)).collect()]
    assert got == [
        (None, dt.date(2019, 3, 2)), (None, dt.date(2019, 7, 1)), (dt.date(2020, 2, 29), dt.date(2020, 2, 29)),
        (dt.date(2019, 1, 5), dt.date(2019, 1, 5)), (None, None), (None, None), (None, None)]


def test_strict_parse_can_roll_dates_over(dirty_landing):
    rows = {r["line_no"]: r for r in parse_strict(dirty_landing, "orders", roll_over_dates=True).collect()}
    assert rows[6]["reject_reason"] is None and rows[6]["order_date"] == dt.date(2018, 7, 1)
    assert rows[14]["reject_reason"] == "type"
