"""Streaming jobs: results after stops and restarts equal the batch results."""

import shutil
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.plans.ingest import ingest_strict
from tillroll.sources.feed import accepted, parse_strict
from tillroll.streaming import feed_stream as S
from tillroll.streaming import jobs as J
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

LANDING_DDL = "source_file string, line_no bigint, feed string, received_at timestamp, line string"


def _made_up_landing(n_files=6, lines_per_file=40, seed=7):
    """Made-up order feed files: valid lines, dirty lines, late lines and a resent file."""
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2019, 12, 1, 0, 30)
    for f in range(n_files):
        name = f"incoming/orders/2019-12-{f + 1:02d}/part-{f}.tsv"
        for i in range(lines_per_file):
            received = start + dt.timedelta(days=f, minutes=7 * i)
            order_day = received.date() - dt.timedelta(days=rng.choice([0, 1, 2, 3, 9, 30]))
            status = rng.choice(["delivered", "delivered", "canceled", "Delivered", "delivered\r"])
            fields = [str(rng.randint(1, 12)), str(1000 + f * 100 + i), str(rng.randint(1, 9)),
                      str(rng.randint(-1, 20)), order_day.isoformat(), status]
            line = "\t".join(fields)
            if i % 13 == 5:
                line = line.replace("\t", " ")
            if i % 17 == 3:
                line = line + "\t"
            rows.append((name, i + 1, "orders", received, line))
    resent = [(r[0].replace(".tsv", "-resend.tsv"), r[1], r[2], r[3] + dt.timedelta(hours=3), r[4])
              for r in rows if r[0].endswith("part-1.tsv")]
    return rows + resent


@pytest.fixture()
def feed(spark, tmp_path):
    rows = _made_up_landing()
    landing = spark.createDataFrame(rows, LANDING_DDL)
    files = sorted({r[0] for r in rows})
    source = tmp_path / "landing"

    def deliver(names):
        for name in names:
            part = landing.where(F.col("source_file") == name)
            part.coalesce(1).write.mode("append").parquet(str(source))

    return landing, files, str(source), deliver


def _run_in_two_phases(spark, feed, tmp_path, start):
    landing, files, source, deliver = feed
    root = str(tmp_path / "out")
    deliver(files[:3])
    start(S.landing_stream(spark, source, max_files_per_trigger=1), root)
    deliver(files[3:])
    start(S.landing_stream(spark, source, max_files_per_trigger=2), root)
    return landing, root


def _start_and_wait(job):
    def start(stream, root):
        S.run_until_caught_up(job(stream, root, available_now=True))
    return start


def test_ingest_survives_restart(spark, feed, tmp_path):
    landing, root = _run_in_two_phases(spark, feed, tmp_path, _start_and_wait(S.start_ingest_orders))
    assert_same_rows(rows_of_spark(S.read_ingested_orders(spark, root)),
                     rows_of_spark(ingest_strict(landing, "orders")))
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == parse_strict(landing, "orders").where("reject_reason IS NOT NULL").count()


def test_delivered_volume_survives_restart(spark, feed, tmp_path):
    landing, root = _run_in_two_phases(spark, feed, tmp_path, _start_and_wait(S.start_delivered_volume))
    expected = (accepted(parse_strict(landing, "orders")).where(F.col("status") == "delivered")
                .groupBy("customer_id").agg(F.sum("number_of_products").cast("bigint"), F.count(F.lit(1))))
    assert_same_rows(rows_of_spark(S.read_delivered_volume(spark, root)), rows_of_spark(expected))


def test_dedupe_keeps_first_arrival(spark, feed, tmp_path):
    landing, root = _run_in_two_phases(spark, feed, tmp_path, _start_and_wait(S.start_dedupe_orders))
    records = accepted(parse_strict(landing, "orders"))
    cols = S.ORDER_COLUMNS
    first = F.min(F.struct("received_at", "source_file", "line_no")).alias("f")
    expected = records.groupBy(*cols).agg(first).select(*cols, "f.source_file", "f.line_no", "f.received_at")
    got = S.read_first_arrivals(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert got.where(F.col("source_file").endswith("-resend.tsv")).count() == 0


def test_late_lines_and_on_time_volume(spark, feed, tmp_path):
    landing, root = _run_in_two_phases(spark, feed, tmp_path, _start_and_wait(S.start_daily_delivered_on_time))
    records = accepted(parse_strict(landing, "orders")).where(F.col("status") == "delivered")
    lagged = records.withColumn("lag", F.datediff(F.to_date("received_at"), "order_date"))
    expected = (lagged.where(F.col("lag") <= 7).groupBy("order_date")
                .agg(F.count(F.lit(1)), F.sum("number_of_products").cast("bigint")))
    assert_same_rows(rows_of_spark(S.read_daily_delivered_on_time(spark, root)), rows_of_spark(expected))
    late = S.read_late_order_lines(spark, root)
    assert late.count() == lagged.where(F.col("lag") > 7).count() > 0


def test_late_order_lines_side_table(spark, feed, tmp_path):
    landing, root = _run_in_two_phases(spark, feed, tmp_path, _start_and_wait(S.start_late_order_lines))
    records = accepted(parse_strict(landing, "orders"))
    expected = (records.withColumn("lag_days", F.datediff(F.to_date("received_at"), "order_date").cast("int"))
                .where(F.col("lag_days") > 7)
                .select("source_file", "line_no", "order_id", "order_date", "received_at", "lag_days"))
    assert_same_rows(rows_of_spark(S.read_late_order_lines(spark, root)), rows_of_spark(expected))


def test_every_checkout_line_is_counted_or_late(spark, sf_tiny, tmp_path):
    """Any batches, and a restart between them, give the same hours."""
    lines = spark.read.parquet(f"{sf_tiny}/checkout_lines.parquet")
    results = []
    for parts in (1, 5):
        source, root = str(tmp_path / f"source{parts}"), str(tmp_path / f"result{parts}")
        for part in range(parts):
            (lines.where(F.pmod(F.xxhash64("order_id", "product_id"), F.lit(parts)) == part)
             .coalesce(1).write.mode("append").parquet(source))
            stream = spark.readStream.schema(lines.schema).parquet(source)
            S.run_until_caught_up(S.start_hourly_order_counts(stream, root, available_now=True))
        hours = S.read_hourly_order_counts(spark, root)
        late = S.read_late_checkout_lines(spark, root).count()
        assert late > 0 and hours.agg(F.sum("order_lines")).first()[0] + late == lines.count()
        results.append(rows_of_spark(hours))
    assert_same_rows(*results)


MATCHED = {  # order: day of its first arrival, day of its shipment's arrival
    1: (3, 10), 2: (3, None), 3: (20, 6), 4: (1, 15), 5: (1, None), 6: (10, 9)}


def _orders_and_shipments():
    """Made-up lines in an order in which early orders arrive last."""
    def line(feed, order, day, name="a", seconds=0):
        text = f"1\t{order}\t1\t1\t2020-01-01\tx" if feed == "orders" else f"{order}\t2020-01-{day:02d}\t\t\tA\tB"
        return (f"incoming/{feed}/{name}.tsv", order, feed, dt.datetime(2020, 1, day) + dt.timedelta(seconds=seconds), text)

    return [line("orders_info", 1, 10), line("orders", 1, 8), line("orders", 1, 3), line("orders_info", 1, 12), line("orders", 2, 3),
            line("orders_info", 3, 6), line("orders", 3, 20), line("orders_info", 3, 5), line("orders_info", 4, 15), line("orders", 4, 1),
            line("orders_info", 5, 15, seconds=1), line("orders", 5, 30), line("orders", 5, 1), line("orders_info", 6, 9, "b"),
            line("orders_info", 6, 9, "a"), line("orders", 6, 10), line("orders_info", 7, 9)]


@pytest.mark.parametrize("runs", [1, 4])
def test_orders_meet_their_shipments(spark, tmp_path, runs):
    """However the arrivals are batched, and with a restart after each batch."""
    rows, source, root = _orders_and_shipments(), str(tmp_path / "source"), str(tmp_path / "out")
    assert S.read_matched_orders(spark, root).collect() == []
    for run in range(runs):
        spark.createDataFrame(rows[run::runs], LANDING_DDL).coalesce(1).write.mode("append").parquet(source)
        S.run_until_caught_up(S.start_match_orders(S.landing_stream(spark, source), S.landing_stream(spark, source), root, available_now=True))
    found = S.read_matched_orders(spark, root).collect()
    assert {r.order_id: (r.order_received_at.day, r.shipment_received_at and r.shipment_received_at.day) for r in found} == MATCHED
    assert {r.order_id: r.departure_date and r.departure_date.day for r in found} == {o: s for o, (_, s) in MATCHED.items()}


def test_results_are_empty_before_the_first_batch(spark, tmp_path):
    for read in (S.read_ingested_orders, S.read_delivered_volume, S.read_first_arrivals, S.read_daily_delivered_on_time,
                 S.read_hourly_order_counts):
        assert read(spark, str(tmp_path)).collect() == []


def test_streams_read_the_landing_table_alone(spark, sf_tiny, tmp_path):
    table = spark.read.parquet(f"{sf_tiny}/landing_lines.parquet").limit(50)
    for name, as_file in (("file", True), ("folder", False)):
        folder = tmp_path / name
        written = folder / "written"
        table.coalesce(1).write.parquet(str(written))
        part = next(written.glob("part-*.parquet"))
        if as_file:
            shutil.copy(part, folder / "landing_lines.parquet")
        else:
            shutil.copytree(written, folder / "landing_lines.parquet")
        shutil.copy(part, folder / "landing_lines.parquet.bak")
        query = (S.landing_table_stream(spark, str(folder)).writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", str(folder / "progress")).format("parquet").start(str(folder / "read")))
        query.awaitTermination()
        assert spark.read.parquet(str(folder / "read")).count() == 50


TABLE_CASES = [
    (J.run_stream_order_counts_with_watermark, J.STREAM_ORDER_COUNTS_WITH_WATERMARK_SQL),
    (J.run_stream_ingest_orders, J.STREAM_INGEST_ORDERS_SQL),
    (J.run_stream_delivered_volume_by_customer, J.STREAM_DELIVERED_VOLUME_BY_CUSTOMER_SQL),
    (J.run_stream_dedupe_orders, J.STREAM_DEDUPE_ORDERS_SQL),
    (J.run_stream_late_order_lines, J.STREAM_LATE_ORDER_LINES_SQL),
    (J.run_stream_daily_delivered_volume_on_time, J.STREAM_DAILY_DELIVERED_VOLUME_ON_TIME_SQL),
    (J.run_stream_match_orders_with_shipments, J.STREAM_MATCH_ORDERS_WITH_SHIPMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", TABLE_CASES, ids=[c[0].__name__ for c in TABLE_CASES])
def test_stream_over_table_matches_sql(spark, sample_dir, job, sql):
    expected = rows_of_duck(duck_connection(sample_dir), sql)
    assert expected
    assert_same_rows(rows_of_spark(job(spark, sample_dir)), expected)
