"""Structured Streaming jobs over the landing feed.

The source is a folder (or glob) of Parquet files holding landing rows
(``source_file, line_no, feed, received_at, line``), to which upstream
collectors add files as feed files arrive.  Every job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off:

* stateless outputs use the file sink, whose commit log makes each micro-batch
  land exactly once;
* jobs with several outputs write each micro-batch to ``batch_id=<n>``
  folders that a replayed batch overwrites, so a replay changes nothing;
* aggregations keep their state in the state store (RocksDB when the session
  uses the library's settings) and emit updated rows per batch; readers take
  the newest row per key.

All results are independent of how arrivals are split into micro-batches.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.store import read_existing
from tillroll.sources.feed import accepted, parse_permissive, parse_strict, rejected
from tillroll.sources.schemas import CHECKOUT_LINES, LANDING_LINES, ORDER_LINES
from tillroll.sources.tables import table_path
from tillroll.sources.text import numbered_lines, whole_files

ORDER_COLUMNS = ORDER_LINES.fieldNames()
LATE_AFTER_DAYS = 7
MATCH_WITHIN_DAYS = 14
SHIPMENT_RECORD = ("struct<received_at: timestamp, source_file: string, line_no: bigint, departure_date: date, "
                   "delivery_date: date>")


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landing rows from the Parquet files under ``path``."""
    reader = spark.readStream.schema(LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def feed_file_stream(spark: SparkSession, path: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming landing rows read straight from feed files arriving under
    ``path``, each file numbered line by line.  A file is one row at first, so it
    must stay under 2 GB; ``read_feed_files`` has no such limit."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = whole_files(reader.text(path, wholetext=True, recursiveFileLookup=True))
    return numbered_lines(files).select("source_file", "line_no", F.lit(feed).alias("feed"), "received_at", "line")


def landing_table_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the stored landing table of ``data_dir`` (a file or a folder)."""
    return landing_stream(spark, stream_path(spark, table_path(data_dir, "landing_lines")), max_files_per_trigger)


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as a stream can read it: a folder as it is, a file as a pattern that only it fits."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return path if status.isDirectory() else f"{path[:-1]}[{path[-1]}]"


def accepted_orders(stream: DataFrame) -> DataFrame:
    """Order records accepted by the strict rules, with their lineage columns."""
    return accepted(parse_strict(stream, "orders"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def lag_days(received_at: Column, order_date: Column) -> Column:
    return F.datediff(utc_date(received_at), order_date).cast("int")


def _paths(root: str, name: str) -> tuple[str, str]:
    return posixpath.join(root, name), posixpath.join(root, "_checkpoints", name)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _file_sink(df: DataFrame, root: str, name: str, available_now: bool, processing_time: str | None,
               output_mode: str = "append") -> StreamingQuery:
    path, checkpoint = _paths(root, name)
    writer = df.writeStream.format("parquet").outputMode(output_mode).option("path", path)
    return _start(writer, checkpoint, available_now, processing_time)


def _batch_folders(df: DataFrame, root: str, name: str, outputs, available_now: bool,
                   processing_time: str | None, output_mode: str = "append") -> StreamingQuery:
    """Writes ``outputs`` (table name -> function of the batch DataFrame) of each
    micro-batch to ``<root>/<table>/batch_id=<n>``, overwriting on replay."""
    _, checkpoint = _paths(root, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(outputs) > 1:
            batch.persist()
        try:
            for table, select in outputs.items():
                (select(batch).write.mode("overwrite")
                 .parquet(posixpath.join(root, table, f"batch_id={batch_id}")))
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write)
    return _start(writer, checkpoint, available_now, processing_time)


def read_batches(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    return read_existing(spark, posixpath.join(root, table))


def read_latest_per_key(spark: SparkSession, root: str, table: str, keys: list[str], values: list[str],
                        schema: str) -> DataFrame:
    """The newest emitted row per key of an update-mode output with ``schema``; no rows before the first batch."""
    batches = read_batches(spark, root, table)
    if batches is None:
        return spark.createDataFrame([], schema).select(*keys, *values)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return batches.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


# --- jobs ---------------------------------------------------------------------

def start_ingest_orders(stream: DataFrame, root: str, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Parses order feed lines as they arrive: accepted records go to
    ``<root>/order_lines``, rejected lines with their reason to
    ``<root>/quarantine``."""
    parsed = parse_strict(stream, "orders")
    outputs = {
        "order_lines": lambda b: accepted(b).select("source_file", "line_no", *ORDER_COLUMNS),
        "quarantine": lambda b: rejected(b).select("source_file", "line_no", "received_at", "line",
                                                   F.col("reject_reason").alias("reason")),
    }
    return _batch_folders(parsed, root, "ingest_orders", outputs, available_now, processing_time)


def read_ingested_orders(spark: SparkSession, root: str) -> DataFrame:
    batches = read_batches(spark, root, "order_lines")
    if batches is None:
        return spark.createDataFrame([], ORDER_LINES).select(
            F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"), "*")
    return batches.drop("batch_id")


def start_delivered_volume(stream: DataFrame, root: str, status: str = "delivered", available_now: bool = False,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keeps delivered quantity and line count per customer up to date."""
    volume = (accepted_orders(stream).where(F.col("status") == status)
              .groupBy("customer_id")
              .agg(F.sum("number_of_products").cast("bigint").alias("products_number"),
                   F.count(F.lit(1)).alias("count_delivered")))
    return _batch_folders(volume, root, "delivered_volume", {"delivered_volume": lambda b: b},
                          available_now, processing_time, output_mode="update")


def read_delivered_volume(spark: SparkSession, root: str) -> DataFrame:
    return read_latest_per_key(spark, root, "delivered_volume", ["customer_id"],
                               ["products_number", "count_delivered"],
                               "customer_id bigint, products_number bigint, count_delivered bigint")


def start_dedupe_orders(stream: DataFrame, root: str, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keeps one row per distinct order record with its earliest arrival.

    The earliest arrival is a running minimum kept in state, so the result does
    not depend on which copy a micro-batch happens to see first.
    """
    first = F.min(F.struct("received_at", "source_file", "line_no")).alias("first")
    firsts = accepted_orders(stream).groupBy(*ORDER_COLUMNS).agg(first)
    return _batch_folders(firsts, root, "dedupe_orders",
                          {"first_arrivals": lambda b: b.select(*ORDER_COLUMNS, "first.*")},
                          available_now, processing_time, output_mode="update")


def read_first_arrivals(spark: SparkSession, root: str) -> DataFrame:
    lineage = "source_file string, line_no bigint, received_at timestamp"
    batches = read_batches(spark, root, "first_arrivals")
    if batches is None:
        return spark.createDataFrame([], ORDER_LINES).join(spark.createDataFrame([], lineage))
    first = F.min(F.struct("received_at", "source_file", "line_no")).alias("first")
    return (batches.groupBy(*ORDER_COLUMNS).agg(first)
            .select(*ORDER_COLUMNS, "first.source_file", "first.line_no", "first.received_at"))


def late_records(stream: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    lagged = accepted_orders(stream).withColumn("lag_days", lag_days(F.col("received_at"), F.col("order_date")))
    return lagged.where(F.col("lag_days") > late_after_days)


def start_late_order_lines(stream: DataFrame, root: str, late_after_days: int = LATE_AFTER_DAYS,
                           available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Writes order records that arrive more than ``late_after_days`` after
    their order date to the side table ``<root>/late_order_lines``."""
    late = late_records(stream, late_after_days).select(
        "source_file", "line_no", "order_id", "order_date", "received_at", "lag_days")
    return _file_sink(late, root, "late_order_lines", available_now, processing_time)


def read_late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, "late_order_lines"))


def start_daily_delivered_on_time(stream: DataFrame, root: str, late_after_days: int = LATE_AFTER_DAYS,
                                  status: str = "delivered", available_now: bool = False,
                                  processing_time: str | None = None) -> list[StreamingQuery]:
    """Daily delivered quantity and lines from records that arrive on time;
    late records are routed to ``<root>/late_order_lines``."""
    lagged = (accepted_orders(stream).where(F.col("status") == status)
              .withColumn("lag_days", lag_days(F.col("received_at"), F.col("order_date"))))
    daily = (lagged.where(~(F.col("lag_days") > late_after_days))
             .groupBy("order_date")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("number_of_products").cast("bigint").alias("quantity")))
    late = lagged.where(F.col("lag_days") > late_after_days).select(
        "source_file", "line_no", "order_id", "order_date", "received_at", "lag_days")
    return [
        _batch_folders(daily, root, "daily_on_time", {"daily_on_time": lambda b: b},
                       available_now, processing_time, output_mode="update"),
        _file_sink(late, root, "late_order_lines", available_now, processing_time),
    ]


def read_daily_delivered_on_time(spark: SparkSession, root: str) -> DataFrame:
    return read_latest_per_key(spark, root, "daily_on_time", ["order_date"], ["lines", "quantity"],
                               "order_date date, lines bigint, quantity bigint")


def start_hourly_order_counts(checkout: DataFrame, root: str, late_after: str = "24 hours", available_now: bool = False,
                              processing_time: str | None = None) -> list[StreamingQuery]:
    """Checkout lines per UTC hour of ordering.

    An hour is closed for lines that arrive ``late_after`` its end or later:
    they go to ``<root>/late_checkout_lines``, as do lines without a time of
    ordering.  Each line is judged by its own arrival, so batches and their
    order change nothing; the state is one row per hour.
    """
    hour = F.window("ordered_at", "1 hour")
    late = F.coalesce(F.col("received_at") >= F.date_trunc("hour", "ordered_at") + F.expr(f"interval 1 hour + interval {late_after}"), F.lit(True))
    counts = (checkout.where(~late).groupBy(hour.alias("window"))
              .agg(F.count(F.lit(1)).alias("order_lines"),
                   F.count_if(F.col("status") == "delivered").alias("delivered_lines"),
                   F.sum("number_of_products").cast("bigint").alias("quantity"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "order_lines", "delivered_lines", "quantity"))
    return [_batch_folders(counts, root, "hourly_order_counts", {"hourly_order_counts": lambda b: b},
                           available_now, processing_time, output_mode="update"),
            _file_sink(checkout.where(late), root, "late_checkout_lines", available_now, processing_time)]


def read_hourly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_latest_per_key(spark, root, "hourly_order_counts", ["window_start", "window_end"],
                               ["order_lines", "delivered_lines", "quantity"],
                               "window_start timestamp, window_end timestamp, order_lines bigint, "
                               "delivered_lines bigint, quantity bigint")


def read_late_checkout_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CHECKOUT_LINES).parquet(posixpath.join(root, "late_checkout_lines"))


def start_match_orders(orders: DataFrame, shipments: DataFrame, root: str, within_days: int = MATCH_WITHIN_DAYS,
                       available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Finds the shipment record of each new order while both feeds arrive.

    ``orders`` and ``shipments`` are streams of landing rows.  An order's earliest arrival
    can still move and so can its shipment, so the state keeps, per order, the
    earliest arrival and all shipment records seen, also those without
    an order yet.  An order has few of them; repeats of a record are kept once.
    """
    record = F.struct("received_at", "source_file", "line_no", "departure_date", "delivery_date")
    placed = accepted_orders(orders).select("order_id", F.col("received_at").alias("order_received_at"),
                                            F.lit(None).cast(SHIPMENT_RECORD).alias("record"))
    shipped = (parse_permissive(shipments, "orders_info").where(F.col("id").isNotNull())
               .select(F.col("id").alias("order_id"), F.lit(None).cast("timestamp").alias("order_received_at"),
                       record.cast(SHIPMENT_RECORD).alias("record")))
    known = (placed.unionByName(shipped).groupBy("order_id")
             .agg(F.min("order_received_at").alias("order_received_at"), F.collect_set("record").alias("records")))

    def match(batch: DataFrame) -> DataFrame:
        distance = within_days * 86_400_000_000
        near = F.filter("records", lambda r: F.abs(F.unix_micros(r.received_at) - F.unix_micros("order_received_at")) <= distance)
        first = F.array_min(near)  # by arrival, then file and line
        return (batch.where(F.col("order_received_at").isNotNull()).withColumn("first", first)
                .select("order_id", "order_received_at", F.col("first.received_at").alias("shipment_received_at"),
                        "first.departure_date", "first.delivery_date"))

    return _batch_folders(known, root, "matched_orders", {"matched_orders": match}, available_now, processing_time,
                          output_mode="update")


def read_matched_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every order so far; all columns of the shipment are NULL while it has none."""
    return read_latest_per_key(spark, root, "matched_orders", ["order_id"],
                               ["order_received_at", "shipment_received_at", "departure_date", "delivery_date"],
                               "order_id bigint, order_received_at timestamp, shipment_received_at timestamp, "
                               "departure_date date, delivery_date date")


def run_until_caught_up(queries) -> None:
    """Waits for ``availableNow`` queries to process everything present."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
