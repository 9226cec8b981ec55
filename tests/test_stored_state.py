"""Tables that jobs keep and go on from."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillroll.operators.store import latest_version, read_existing
from tillroll.plans import ingest as I
from tillroll.plans import upserts as U
from tillroll.sources.schemas import LANDING_LINES, ORDER_LINES, PRODUCTS
from tillroll.sources.tables import Tables


def landing(spark, lines, file="incoming/orders/1/a.tsv"):
    """Made-up order feed lines."""
    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(file, i, "orders", at, line) for i, line in enumerate(lines, 1)], LANDING_LINES)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(7, "Phone", 10.0, 1)], PRODUCTS)


LINES = [f"1\t{i}\t7\t{i}\t2019-12-0{i}\tdelivered" for i in range(1, 5)]


def spend(table):
    return {r.order_date.day: r.total_price for r in table.collect()}


def test_a_growing_file_is_folded_in_once(spark, products, tmp_path):
    none, root = spark.createDataFrame([], ORDER_LINES), str(tmp_path)
    for n, expected in ((2, {1: 10.0, 2: 20.0}), (4, {1: 10.0, 2: 20.0, 3: 30.0, 4: 40.0}), (4, {1: 10.0, 2: 20.0, 3: 30.0, 4: 40.0})):
        assert spend(U.refresh_daily_spend(spark, root, none, products, landing(spark, LINES[:n]))) == expected
    with pytest.raises(ValueError, match="changed"):
        U.refresh_daily_spend(spark, root, none, products, landing(spark, ["broken", *LINES[1:]]))


def test_a_store_that_cannot_be_read_is_not_taken_for_a_new_one(spark, products, tmp_path):
    none, root = spark.createDataFrame([], ORDER_LINES), str(tmp_path)
    U.refresh_daily_spend(spark, root, none, products, landing(spark, LINES))
    hidden = tmp_path / "runs"
    hidden.rename(tmp_path / "runs-kept")
    hidden.write_text("not a table")
    with pytest.raises(Exception, match="runs"):
        U.refresh_daily_spend(spark, root, none, products, landing(spark, LINES)).collect()
    hidden.unlink()
    (tmp_path / "runs-kept").rename(hidden)
    assert spend(U.DailySpendStore(spark, root).table()) == {1: 10.0, 2: 20.0, 3: 30.0, 4: 40.0}


def test_only_a_missing_path_means_no_table(spark, tmp_path):
    assert read_existing(spark, str(tmp_path / "none")) is None and latest_version(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        read_existing(spark, str(tmp_path / "empty"))


def test_empty_feeds_give_no_rows(spark):
    for feed in ("orders", "customers", "products"):
        found = I.ingest(landing(spark, []), feed)
        assert found.collect() == [] and found.columns[:3] == ["source_file", "line_no", I.FEEDS[feed].fieldNames()[0]]


def test_merges_add_versions_to_a_lasting_folder(spark, sf_tiny, tmp_path):
    for version in range(2):
        merged = U.run_upsert_products_from_feed(spark, sf_tiny, root=str(tmp_path))
        assert latest_version(spark, str(tmp_path / "table")) == version and merged.count() > 0


@pytest.mark.parametrize("separator", ["|", "||", ".", "\\E", "$^"])
def test_any_literal_separator(spark, sf_tiny, separator):
    lines = Tables(spark, sf_tiny).landing.where("feed = 'orders'")
    assert lines.where(F.contains("line", F.lit(separator))).count() == 0 or separator == "."
    lines = lines.where(~F.contains("line", F.lit(separator)))
    other = lines.withColumn("line", F.replace("line", F.lit("\t"), F.lit(separator)))
    found = I.ingest(other, "orders", separator)
    assert found.count() > 0 and found.exceptAll(I.ingest(lines, "orders")).count() == 0
