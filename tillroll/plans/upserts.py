"""Keeping stored tables current from the landing feed.

* ``upsert_*_from_feed`` merge feed records into the register, catalogue or
  shipment table: per id the latest record (by arrival time, then file, then
  line) replaces every stored row of that id.  The latest record is picked by
  a partial ``max_by`` aggregate, so an id with many records never gathers in
  one task.  The merged table is written as a new table version, on which the
  next merge builds.
* ``refresh_daily_spend`` keeps a stored per-customer daily spend table
  current by folding in the accepted records of feed files not applied yet.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import amount
from tillroll.operators.enrich import prices_by_product
from tillroll.operators.merge import latest_per_key, upsert
from tillroll.operators.store import latest_version, read_existing, read_version, write_table, write_version
from tillroll.session import fresh_dir
from tillroll.sources.feed import accepted, parse_permissive, parse_strict, rejected
from tillroll.sources.schemas import CUSTOMERS, FEEDS, ORDER_LINES, PRODUCTS, SHIPMENTS
from tillroll.plans.ingest import permissive_sql, strict_parse_sql
from tillroll.sources.tables import Tables

ARRIVAL_ORDER = ("received_at", "source_file", "line_no")


def merge_feed_records(base: DataFrame, records: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """``base`` with every id present in ``records`` replaced by its latest record."""
    latest = latest_per_key(records, key, columns, ARRIVAL_ORDER)
    return upsert(base.select(*columns), latest, key)


def feed_records(landing: DataFrame, feed: str) -> DataFrame:
    """The records of ``feed`` that may replace stored rows, with their arrival.

    Shipment lines are read permissively: records with an id count, NULL fields included.
    """
    if feed == "orders_info":
        return parse_permissive(landing, feed).where(F.col("id").isNotNull())
    return accepted(parse_strict(landing, feed))


def upsert_customers_from_feed(customers: DataFrame, landing: DataFrame) -> DataFrame:
    return merge_feed_records(customers, feed_records(landing, "customers"), CUSTOMERS.fieldNames())


def upsert_products_from_feed(products: DataFrame, landing: DataFrame) -> DataFrame:
    return merge_feed_records(products, feed_records(landing, "products"), PRODUCTS.fieldNames())


def upsert_shipments_from_feed(shipments: DataFrame, landing: DataFrame) -> DataFrame:
    return merge_feed_records(shipments, feed_records(landing, "orders_info"), SHIPMENTS.fieldNames())


def merge_into_stored(spark: SparkSession, root: str, first: DataFrame, landing: DataFrame, feed: str) -> DataFrame:
    """Merges ``feed`` into the table kept under ``root``, as a new version, and returns that.

    The merge goes on from the last version; ``first`` is the table to begin
    with when there is none.  Versions keep when each row's record arrived
    (``arrived``, NULL for rows of ``first``), so feeds may come in any order
    or twice: an older record never replaces a newer one.  Rejected lines of
    strictly read feeds are added to ``quarantine``, each once.
    """
    columns = FEEDS[feed].fieldNames()
    table = posixpath.join(root, "table")
    if latest_version(spark, table) is None:
        stored = first.select(*columns)
    else:
        stored = read_version(spark, table)
    arrival = F.struct(*ARRIVAL_ORDER)
    if "arrived" not in stored.columns:
        stored = stored.withColumn("arrived", F.when(F.lit(False), F.struct(
            *[F.lit(None).cast(landing.schema[c].dataType).alias(c) for c in ARRIVAL_ORDER])))
    latest = latest_per_key(feed_records(landing, feed).withColumn("arrived", arrival), "id", [*columns, "arrived"], ["arrived"])
    seen = stored.where("arrived is not null").select("id", F.col("arrived").alias("seen"))
    newer = latest.join(seen, "id", "left").where("seen is null or arrived > seen").select(*columns, "arrived")

    if feed != "orders_info":
        quarantine = posixpath.join(root, "quarantine")
        lines = rejected(parse_strict(landing, feed))
        known = read_existing(spark, quarantine)
        if known is not None:
            lines = lines.join(known.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti").select(*lines.columns)
        write_table(lines, quarantine, mode="append")
    version = write_version(upsert(stored, newer, "id"), table)
    return read_version(spark, table, version).select(*columns)


def run_upsert_customers_from_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge_into_stored(spark, root or fresh_dir(spark, "customers-merge"), t.customers, t.landing, "customers")


def run_upsert_products_from_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge_into_stored(spark, root or fresh_dir(spark, "products-merge"), t.products, t.landing, "products")


def run_upsert_shipments_from_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge_into_stored(spark, root or fresh_dir(spark, "shipments-merge"), t.shipments, t.landing, "orders_info")


# --- incremental daily spend ---------------------------------------------------

def daily_spend_rows(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Spend per (customer id, order date) over lines with a catalogue match,
    with the ``month`` the stored table is partitioned by."""
    priced = lines.join(prices_by_product(products), "product_id", "inner")
    return (priced.groupBy("customer_id", "order_date")
            .agg(F.sum(amount("number_of_products", "price_total")).alias("total_price"))
            .withColumn("month", F.trunc("order_date", "month")))


def _by_month(rows: DataFrame) -> DataFrame:
    """Rows range-partitioned by (month, customer), so each write task covers
    one or two months and a month partition gets few, large files."""
    return rows.repartitionByRange(F.col("month"), F.col("customer_id"))


SPEND = "customer_id bigint, order_date date, total_price double, month date"
APPLIED = "source_file string, run string, last_line bigint, records bigint"


class DailySpendStore:
    """A per-customer daily spend table kept current from order feed files.

    Layout under ``root``:

    * ``spend/month=.../``   the table, partitioned by order month
    * ``applied/``           how far each feed file has been folded in: per run, the last
      line number and the number of records up to there
    * ``staged/files-<id>/`` the feed files a run folds in
    * ``staged/delta-<id>/`` that run's spend per customer and day from those files
    * ``staged/run=<id>/``   new rows of the months the run touches
    * ``runs/``              one row per event: ``initialized``, ``staged`` or ``published``

    A run folds the accepted records behind the last applied line of each file into the months
    they touch: it stages the new rows of those months, records the run as
    staged, overwrites just those month partitions (dynamic partition
    overwrite), records the applied files and marks the run published.  A run
    interrupted after staging is published again by the next refresh before
    anything new is read, and overwriting the same months with the same
    staged rows is harmless, so nothing is lost or counted twice.  One
    refresh at a time may run against a store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def _events(self) -> list[tuple[str, str]]:
        """(run, event) rows of the run log: one or two per refresh, a small list."""
        runs = read_existing(self.spark, self._path("runs"), "run string, event string")
        if runs is None:
            return []
        return [(r["run"], r["event"]) for r in runs.select("run", "event").collect()]

    def exists(self) -> bool:
        return any(event == "initialized" for _, event in self._events())

    def table(self) -> DataFrame:
        return self._spend().select("customer_id", "order_date", "total_price")

    def _spend(self) -> DataFrame:
        return self.spark.read.schema(SPEND).parquet(self._path("spend"))

    def applied_files(self) -> DataFrame:
        applied = read_existing(self.spark, self._path("applied"), APPLIED)
        return self.spark.createDataFrame([], APPLIED) if applied is None else applied

    def _log(self, run: str, event: str) -> None:
        (self.spark.createDataFrame([(run, event)], "run string, event string")
         .withColumn("at", F.current_timestamp())
         .write.mode("append").parquet(self._path("runs")))

    def initialize(self, order_lines: DataFrame, products: DataFrame) -> None:
        """Builds the table from the stored order lines (overwrites a partial build)."""
        rows = daily_spend_rows(order_lines.select(*ORDER_LINES.fieldNames()), products)
        _by_month(rows).write.mode("overwrite").partitionBy("month").parquet(self._path("spend"))
        self._log("initial", "initialized")

    def _pending_runs(self) -> list[str]:
        events = self._events()
        staged = {run for run, event in events if event == "staged"}
        published = {run for run, event in events if event == "published"}
        return sorted(staged - published)

    def _publish(self, run: str) -> None:
        staged = self.spark.read.schema(SPEND).parquet(self._path("staged", f"run={run}"))
        (staged.select("customer_id", "order_date", "total_price", "month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self._path("spend")))
        (self.spark.read.schema(APPLIED).parquet(self._path("staged", f"files-{run}"))
         .write.mode("append").parquet(self._path("applied")))
        self._log(run, "published")

    def refresh(self, feed_records: DataFrame, products: DataFrame) -> int:
        """Folds in accepted order records (with ``source_file`` and ``line_no``)
        not applied yet.  Returns the number of files with such records."""
        for run in self._pending_runs():
            self._publish(run)
        run, file_count = self.stage(feed_records, products)
        if run is not None:
            self._publish(run)
        return file_count

    def stage(self, feed_records: DataFrame, products: DataFrame) -> tuple[str | None, int]:
        """Writes the new rows of the touched months and records the run as
        staged; returns the run id (None when there is nothing new) and the
        number of new files."""
        before = self.applied_files().groupBy("source_file").agg(
            F.max("last_line").alias("applied_line"), F.max("records").alias("applied_records"))
        behind = F.col("applied_line").isNull() | (F.col("line_no") > F.col("applied_line"))
        files = (feed_records.select("source_file", "line_no").join(before, "source_file", "left")
                 .groupBy("source_file", "applied_line", "applied_records")
                 .agg(F.max("line_no").alias("last_line"), F.count(F.lit(1)).alias("records"),
                      F.count_if(~behind).alias("still_there")))
        changed = files.where(F.col("still_there") != F.col("applied_records")).select("source_file").first()
        if changed is not None:
            raise ValueError(f"lines of {changed[0]} that are already applied have changed")
        run = uuid.uuid4().hex[:12]
        files = (files.where(F.col("applied_line").isNull() | (F.col("last_line") > F.col("applied_line")))
                 .select("source_file", F.lit(run).alias("run"), "last_line", "records", "applied_line"))
        files.write.mode("overwrite").parquet(self._path("staged", f"files-{run}"))
        files = self.spark.read.schema(f"{APPLIED}, applied_line bigint").parquet(self._path("staged", f"files-{run}"))
        file_count = files.count()
        if file_count == 0:
            return None, 0
        new_records = feed_records.join(files.select("source_file", "applied_line"), "source_file").where(behind)
        # The delta is written once and read back: months and merge reuse it
        # without parsing the feed again.
        (daily_spend_rows(new_records.select(*ORDER_LINES.fieldNames()), products)
         .write.mode("overwrite").parquet(self._path("staged", f"delta-{run}")))
        delta = self.spark.read.parquet(self._path("staged", f"delta-{run}"))
        # Touched months: at most one row per calendar month.
        months = [r["month"] for r in delta.select("month").distinct().collect()]
        touched = F.col("month").isin(*[m for m in months if m is not None])
        if None in months:
            touched = touched | F.col("month").isNull()
        old = self._spend().where(touched)
        merged = (old.select("customer_id", "order_date", "total_price", "month").unionByName(delta)
                  .groupBy("customer_id", "order_date", "month")
                  .agg(F.sum("total_price").alias("total_price")))
        _by_month(merged).write.mode("overwrite").parquet(self._path("staged", f"run={run}"))
        self._log(run, "staged")
        return run, file_count


def refresh_daily_spend(spark: SparkSession, root: str, order_lines: DataFrame, products: DataFrame,
                        landing: DataFrame) -> DataFrame:
    """Creates the store at ``root`` from ``order_lines`` when missing, folds in
    the order feed and returns the current table."""
    store = DailySpendStore(spark, root)
    if not store.exists():
        store.initialize(order_lines, products)
    records = accepted(parse_strict(landing, "orders", keep=("source_file", "line_no", "received_at")))
    store.refresh(records, products)
    return store.table()


def run_refresh_daily_spend_with_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Goes on from the store under ``root``, or builds one in a new folder."""
    t = Tables(spark, data_dir)
    return refresh_daily_spend(spark, root or fresh_dir(spark, "daily-spend"), t.order_lines, t.products, t.landing)




# --- SQL statements of the same results --------------------------------------

def _upsert_sql(table: str, columns: list[str], records: str) -> str:
    cols = ", ".join(columns)
    return f"""
WITH r AS ({records}),
latest AS (SELECT {cols} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
  FROM r) AS x WHERE rn = 1)
SELECT {cols} FROM {table} WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT {cols} FROM latest
"""


UPSERT_CUSTOMERS_FROM_FEED_SQL = _upsert_sql(
    "shop_customers", CUSTOMERS.fieldNames(),
    f"SELECT * FROM ({strict_parse_sql('customers')}) AS s WHERE reason IS NULL")
UPSERT_PRODUCTS_FROM_FEED_SQL = _upsert_sql(
    "catalog_products", PRODUCTS.fieldNames(),
    f"SELECT * FROM ({strict_parse_sql('products')}) AS s WHERE reason IS NULL")
UPSERT_SHIPMENTS_FROM_FEED_SQL = _upsert_sql(
    "order_shipments", SHIPMENTS.fieldNames(),
    f"SELECT p.*, l.received_at FROM ({permissive_sql('orders_info')}) AS p "
    "JOIN landing_lines l USING (source_file, line_no) WHERE p.id IS NOT NULL")

REFRESH_DAILY_SPEND_WITH_FEED_SQL = f"""
WITH lines AS (
  SELECT customer_id, product_id, number_of_products, order_date FROM order_lines
  UNION ALL
  SELECT customer_id, product_id, number_of_products, order_date
  FROM ({strict_parse_sql('orders')}) AS s WHERE reason IS NULL)
SELECT l.customer_id, l.order_date, SUM(l.number_of_products * p.price) AS total_price
FROM lines l JOIN catalog_products p ON l.product_id = p.id
GROUP BY l.customer_id, l.order_date
"""
