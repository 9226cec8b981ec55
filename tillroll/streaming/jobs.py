"""Running the streaming jobs over a stored landing table until caught up.

Each run streams the landing table of ``data_dir`` with an ``availableNow``
trigger into ``root``, going on from what is there (default: a fresh folder
under the shared folder), waits until every
landing row present has been processed, and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.ingest import permissive_sql, strict_accepted_sql, strict_parse_sql
from tillroll.session import fresh_dir
from tillroll.sources.schemas import CHECKOUT_LINES
from tillroll.sources.tables import table_path
from tillroll.streaming import feed_stream as S


def run_stream_ingest_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream-ingest-orders")
    S.run_until_caught_up(S.start_ingest_orders(S.landing_table_stream(spark, data_dir), root, available_now=True))
    return S.read_ingested_orders(spark, root)


def run_stream_delivered_volume_by_customer(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream-delivered-volume")
    S.run_until_caught_up(S.start_delivered_volume(S.landing_table_stream(spark, data_dir), root,
                                                   available_now=True))
    return S.read_delivered_volume(spark, root)


def run_stream_dedupe_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream-dedupe-orders")
    S.run_until_caught_up(S.start_dedupe_orders(S.landing_table_stream(spark, data_dir), root, available_now=True))
    return S.read_first_arrivals(spark, root)


def run_stream_late_order_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream-late-lines")
    S.run_until_caught_up(S.start_late_order_lines(S.landing_table_stream(spark, data_dir), root,
                                                   available_now=True))
    return S.read_late_order_lines(spark, root)


def run_stream_daily_delivered_volume_on_time(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream-daily-on-time")
    S.run_until_caught_up(S.start_daily_delivered_on_time(S.landing_table_stream(spark, data_dir), root,
                                                          available_now=True))
    return S.read_daily_delivered_on_time(spark, root)


def run_stream_order_counts_with_watermark(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream-hourly-counts")
    path = S.stream_path(spark, table_path(data_dir, "checkout_lines"))
    checkout = spark.readStream.schema(CHECKOUT_LINES).parquet(path)
    S.run_until_caught_up(S.start_hourly_order_counts(checkout, root, available_now=True))
    return S.read_hourly_order_counts(spark, root)


def run_stream_match_orders_with_shipments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "stream-match-orders")
    orders, shipments = (S.landing_table_stream(spark, data_dir) for _ in range(2))
    S.run_until_caught_up(S.start_match_orders(orders, shipments, root, available_now=True))
    return S.read_matched_orders(spark, root)


# --- SQL statements of the final results once every landing row has arrived ----

_ACCEPTED_ORDERS = f"SELECT * FROM ({strict_parse_sql('orders')}) AS s WHERE reason IS NULL"
_LAGGED = f"""SELECT *, CAST(date_diff('day', order_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER)
  AS lag_days FROM ({_ACCEPTED_ORDERS}) AS a"""

STREAM_INGEST_ORDERS_SQL = strict_accepted_sql("orders")

STREAM_DELIVERED_VOLUME_BY_CUSTOMER_SQL = f"""
SELECT customer_id, CAST(SUM(number_of_products) AS BIGINT) AS products_number, COUNT(*) AS count_delivered
FROM ({_ACCEPTED_ORDERS}) AS a WHERE status = 'delivered' GROUP BY customer_id
"""

STREAM_DEDUPE_ORDERS_SQL = f"""
SELECT customer_id, order_id, product_id, number_of_products, order_date, status, source_file, line_no, received_at
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY customer_id, order_id, product_id, number_of_products, order_date, status
        ORDER BY received_at, source_file, line_no) AS rn
      FROM ({_ACCEPTED_ORDERS}) AS a) AS r
WHERE rn = 1
"""

STREAM_LATE_ORDER_LINES_SQL = f"""
SELECT source_file, line_no, order_id, order_date, received_at, lag_days
FROM ({_LAGGED}) AS l WHERE lag_days > 7
"""

STREAM_DAILY_DELIVERED_VOLUME_ON_TIME_SQL = f"""
SELECT order_date, COUNT(*) AS lines, CAST(SUM(number_of_products) AS BIGINT) AS quantity
FROM ({_LAGGED}) AS l WHERE status = 'delivered' AND NOT (lag_days > 7)
GROUP BY order_date
"""

STREAM_ORDER_COUNTS_WITH_WATERMARK_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS order_lines,
  COUNT(*) FILTER (WHERE status = 'delivered') AS delivered_lines, CAST(SUM(number_of_products) AS BIGINT) AS quantity
FROM (SELECT *, date_trunc('hour', ordered_at) AS window_start FROM checkout_lines WHERE ordered_at IS NOT NULL) AS c
WHERE received_at < window_start + INTERVAL 25 HOUR
GROUP BY window_start
"""

STREAM_MATCH_ORDERS_WITH_SHIPMENTS_SQL = f"""
WITH placed AS (SELECT order_id, MIN(received_at) AS order_received_at FROM ({_ACCEPTED_ORDERS}) AS a GROUP BY order_id),
shipped AS (SELECT p.*, l.received_at FROM ({permissive_sql('orders_info')}) AS p
            JOIN landing_lines l USING (source_file, line_no) WHERE p.id IS NOT NULL)
SELECT o.order_id, o.order_received_at, s.received_at AS shipment_received_at, s.departure_date, s.delivery_date
FROM placed o LEFT JOIN shipped s ON s.id = o.order_id
  AND s.received_at BETWEEN o.order_received_at - INTERVAL 14 DAY AND o.order_received_at + INTERVAL 14 DAY
QUALIFY ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY s.received_at, s.source_file, s.line_no) = 1
"""
