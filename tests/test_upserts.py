"""Feed merges and the incremental daily spend table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import upserts as U
from tillroll.sources.feed import accepted, parse_strict
from tillroll.sources.tables import Tables
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

CASES = [
    (U.run_upsert_customers_from_feed, U.UPSERT_CUSTOMERS_FROM_FEED_SQL),
    (U.run_upsert_products_from_feed, U.UPSERT_PRODUCTS_FROM_FEED_SQL),
    (U.run_upsert_shipments_from_feed, U.UPSERT_SHIPMENTS_FROM_FEED_SQL),
    (U.run_refresh_daily_spend_with_feed, U.REFRESH_DAILY_SPEND_WITH_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sample_dir, job, sql):
    expected = rows_of_duck(duck_connection(sample_dir), sql)
    assert expected
    assert_same_rows(rows_of_spark(job(spark, sample_dir)), expected)


def test_merge_is_idempotent(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    once = U.upsert_customers_from_feed(t.customers, t.landing)
    twice = U.upsert_customers_from_feed(once, t.landing)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))


def test_latest_record_wins(spark):
    base = spark.createDataFrame([(1, "Old", 5.0, 1), (1, "Old", 5.0, 1), (2, "Keep", 7.0, 2)],
                                 "id bigint, name string, price double, number_of_products int")
    t0 = dt.datetime(2020, 1, 1)
    # Made-up product feed lines: two records for id 1 at the same time, an
    # older one, a later rejected one and a new id.
    lines = [("a.tsv", 1, "products", t0, "1\tFirst\t1.5\t3"),
             ("b.tsv", 1, "products", t0, "1\tSecond\t2.5\t4"),
             ("a.tsv", 2, "products", t0 - dt.timedelta(hours=1), "1\tEarlier\t9\t9"),
             ("a.tsv", 3, "products", t0 + dt.timedelta(hours=5), "1\tBad\tinf\t9"),
             ("a.tsv", 4, "products", t0, "3\tNew\t.5\t0")]
    landing = spark.createDataFrame(lines, "source_file string, line_no bigint, feed string, "
                                           "received_at timestamp, line string")
    got = sorted(tuple(r) for r in U.upsert_products_from_feed(base, landing).collect())
    assert got == [(1, "Second", 2.5, 4), (2, "Keep", 7.0, 2), (3, "New", 0.5, 0)]


def test_merges_go_on_from_the_last_version(spark, tmp_path):
    base = spark.createDataFrame([(1, "Old", 5.0, 1), (1, "Old", 5.0, 1), (2, "Keep", 7.0, 2)],
                                 "id bigint, name string, price double, number_of_products int")
    day = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)

    def landing(*lines):
        return spark.createDataFrame(lines, "source_file string, line_no bigint, feed string, received_at timestamp, line string")

    # Made-up product feeds of two days, each with a rejected line.
    first = landing(("a.tsv", 1, "products", day[0], "1\tFirst\t1.5\t3"), ("a.tsv", 2, "products", day[0], "3\tNew\t2\t0"),
                    ("a.tsv", 3, "products", day[0], "4\tBad\tinf\t9"))
    second = landing(("b.tsv", 1, "products", day[1], "1\tSecond\t2.5\t4"), ("b.tsv", 2, "products", day[1], "no id"))
    expected = [(1, "Second", 2.5, 4), (2, "Keep", 7.0, 2), (3, "New", 2.0, 0)]
    for name, feeds in {"in order": (first, second), "late": (second, first), "again": (first, second, first, second)}.items():
        root = str(tmp_path / name)
        for feed in feeds:
            merged = U.merge_into_stored(spark, root, base, feed, "products")
        assert sorted(map(tuple, merged.collect())) == expected, name
        lines = spark.read.parquet(f"{root}/quarantine").select("source_file", "line_no").collect()
        assert sorted(map(tuple, lines)) == [("a.tsv", 3), ("b.tsv", 2)], name


def _daily_spend_expected(spark, t, landing):
    feed = accepted(parse_strict(landing, "orders")).select(*t.order_lines.columns)
    return U.daily_spend_rows(t.order_lines.unionByName(feed), t.products).drop("month")


def test_refresh_in_steps_and_after_a_stop(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    landing = t.landing
    records = accepted(parse_strict(landing, "orders", keep=("source_file", "line_no", "received_at")))
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    store = U.DailySpendStore(spark, str(tmp_path / "store"))
    store.initialize(t.order_lines, t.products)
    assert store.refresh(records.where(F.col("source_file").isin(*half)), t.products) == len(half)
    # A run that stops after staging is published by the next refresh, once.
    run, staged = store.stage(records, t.products)
    assert run is not None and staged == len(files) - len(half)
    assert store.refresh(records, t.products) == 0
    assert store.refresh(records, t.products) == 0
    assert_same_rows(rows_of_spark(store.table()), rows_of_spark(_daily_spend_expected(spark, t, landing)))
    assert store.applied_files().select("source_file").distinct().count() == len(files)


def test_refresh_rewrites_only_its_months_under_static_overwrite(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    records = accepted(parse_strict(t.landing, "orders", keep=("source_file", "line_no", "received_at")))
    store = U.DailySpendStore(spark, str(tmp_path / "store"))
    store.initialize(t.order_lines, t.products)
    before = store.table().count()
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        store.refresh(records, t.products)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert store.table().count() >= before
    assert_same_rows(rows_of_spark(store.table()), rows_of_spark(_daily_spend_expected(spark, t, t.landing)))


def test_clustered_fact_table_gives_the_same_report(spark, sf_small, tmp_path):
    import shutil
    from tillroll.operators.store import write_clustered
    from tillroll.plans import reports as R
    folder = tmp_path / "clustered"
    folder.mkdir()
    for name in ("shop_customers", "catalog_products"):
        shutil.copy(f"{sf_small}/{name}.parquet", folder / f"{name}.parquet")
    t = Tables(spark, sf_small)
    write_clustered(t.order_lines, str(folder / "order_lines.parquet"), "order_date", 8)
    assert len(list((folder / "order_lines.parquet").glob("*.parquet"))) >= 2
    assert_same_rows(rows_of_spark(R.run_delivered_spend_stats(spark, str(folder))),
                     rows_of_spark(R.run_delivered_spend_stats(spark, sf_small)))
