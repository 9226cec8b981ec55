"""Loading each day's feed lines into the register, catalogue, order lines and shipments.

The four tables are kept as they were at the start plus the records of each
load since, so a load writes only what its day brought.  A load becomes
visible in all four tables at once, when one small file that lists it is added.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parse import drop_trailing_cr
from tillroll.operators.merge import latest_per_key, upsert
from tillroll.operators.store import append_rows, read_existing
from tillroll.plans.ingest import permissive_sql, strict_parse_sql
from tillroll.session import fresh_dir
from tillroll.sources.feed import LINEAGE, STRICT_FEEDS, parse_permissive, parse_strict
from tillroll.sources.schemas import FEEDS
from tillroll.sources.tables import Tables
from tillroll.streaming.feed_stream import utc_date

# The records of all feeds in one table; a feed leaves the others' columns empty.
_FIELDS = {f.name: f for schema in FEEDS.values() for f in schema.fields}
RECORDS = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()), *_FIELDS.values(),
    T.StructField("day", T.DateType()), T.StructField("feed", T.StringType())])
LOADS = "number long, load_date date, load string, feed string, lines long, accepted long, stored_rows long"
KEYED_FEEDS = tuple(feed for feed in FEEDS if feed != "orders")  # a record replaces the rows of its id
NO_ID, BLANK = "no id", "blank"


def classify_lines(landing: DataFrame) -> DataFrame:
    """One row per landing line with its fields, and the ``reason`` if it is rejected."""
    parts = [parse_strict(landing, feed).withColumnRenamed("reject_reason", "reason").withColumn("feed", F.lit(feed))
             for feed in STRICT_FEEDS]
    shipments = parse_permissive(landing, "orders_info", keep=(*LINEAGE, "line"))
    blank = landing.where((F.col("feed") == "orders_info") & (drop_trailing_cr(F.col("line")) == ""))
    parts += [shipments.withColumn("reason", F.when(F.col("id").isNull(), NO_ID)).withColumn("feed", F.lit("orders_info")),
              blank.withColumn("reason", F.lit(BLANK))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


class NightlyTables:
    """The four tables under ``root``, kept current by one load a day.

    * ``start-<id>/<feed>/``  a table as it was at the start
    * ``start-<id>/ids/``     how many rows each id had in it
    * ``records/batch=<id>/day=<day>/``  every line that a load took, accepted or rejected
    * ``loads/``              the finished loads, a file for each day; what isn't listed here doesn't exist

    A load that stops before its file is added leaves nothing visible, and the
    next run does it again.  One run at a time may load into a folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def _finished(self) -> list[Row]:
        """A row for each feed and load: a small list."""
        loads = read_existing(self.spark, self._path("loads"), LOADS)
        return [] if loads is None else loads.orderBy("number", "feed").collect()

    def _finish(self, rows: list[tuple]) -> None:
        append_rows(self.spark, rows, LOADS, self._path("loads"))

    def start(self, tables: dict[str, DataFrame]) -> None:
        """Stores the tables (by feed) to start from, unless that was done before."""
        if self._finished():
            return
        name = f"start-{uuid.uuid4().hex[:12]}"
        for feed, table in tables.items():
            table.select(*FEEDS[feed].fieldNames()).write.parquet(self._path(name, feed))
        ids = reduce(DataFrame.unionByName, [
            self._started(name, feed).groupBy(F.lit(feed).alias("feed"), "id").agg(F.count("*").alias("rows"))
            for feed in KEYED_FEEDS])
        ids.write.parquet(self._path(name, "ids"))
        self._finish([(0, None, name, feed, 0, 0, self._started(name, feed).count()) for feed in FEEDS])

    def _started(self, name: str, feed: str) -> DataFrame:
        return self.spark.read.schema(FEEDS[feed]).parquet(self._path(name, feed))

    def _records(self, loads: list[str]) -> DataFrame:
        """Lines of some loads, whether listed already or not."""
        if not loads:
            return self.spark.createDataFrame([], RECORDS)
        return self.spark.read.schema(RECORDS).option("basePath", self._path("records")).parquet(
            *[self._path("records", load) for load in loads])

    def _loads(self) -> list[str]:
        return sorted({r.load for r in self._finished() if r.number})

    def table(self, feed: str) -> DataFrame:
        """The table of ``feed`` after all finished loads."""
        finished = self._finished()
        columns = FEEDS[feed].fieldNames()
        base = self._started(next(r.load for r in finished if not r.number), feed)
        records = self._records(self._loads()).where((F.col("feed") == feed) & F.col("reason").isNull())
        if feed == "orders":
            return base.unionByName(records.select(*columns))
        return upsert(base, latest_per_key(records, "id", columns), "id")

    def quarantine(self) -> DataFrame:
        """All rejected lines with their reason."""
        return self._records(self._loads()).where(F.col("reason").isNotNull()).select(*LINEAGE, "feed", "line", "reason")

    def report(self) -> DataFrame:
        """Per day and feed: landing lines, accepted ones, and the rows of the feed's table afterwards."""
        return (self.spark.read.schema(LOADS).parquet(self._path("loads")).where("lines > 0")
                .select("load_date", "feed", "lines", "accepted", "stored_rows"))

    def stage(self, days: list[dt.date], landing: DataFrame) -> str:
        """Stores the lines that arrived on ``days`` (UTC) by day and feed, to be loaded from there."""
        batch = f"batch={uuid.uuid4().hex[:12]}"
        first, last = (int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) for d in (min(days), max(days)))
        received = F.col("received_at")
        lines = landing.where((received >= F.timestamp_seconds(F.lit(first))) & (received < F.timestamp_seconds(F.lit(last + 86400)))
                              & utc_date(received).isin(*days))
        (classify_lines(lines).withColumn("day", utc_date(received))
         .write.partitionBy("day", "feed").parquet(self._path("records", batch)))
        return batch

    def load(self, days: list[dt.date], landing: DataFrame) -> list[dt.date]:
        """Loads each of ``days`` that wasn't loaded yet, in order; returns those.

        All lines are parsed and counted together, then one day after the other is finished.
        """
        finished = self._finished()
        days = sorted(set(days) - {r.load_date for r in finished})
        if not days:
            return []
        batch = self.stage(days, landing)
        new = self._records([batch])
        counts = new.groupBy("day", "feed").agg(F.count("*").alias("lines"), F.count_if(F.col("reason").isNull()).alias("accepted"))
        # An id that comes for the first time has one row from then on, instead of as many as at the start.
        keyed = F.col("feed").isin(*KEYED_FEEDS) & F.col("reason").isNull()
        ids = new.where(keyed).groupBy("feed", "id").agg(F.min("day").alias("day"))
        known = self._records(self._loads()).where(keyed).select("feed", "id").distinct()
        start = self.spark.read.schema("feed string, id long, rows long").parquet(
            self._path(next(r.load for r in finished if not r.number), "ids"))
        more = (ids.join(known, ["feed", "id"], "left_anti").join(start, ["feed", "id"], "left")
                .groupBy("day", "feed").agg(F.sum(1 - F.coalesce("rows", F.lit(0))).alias("more")))
        found = counts.join(more, ["day", "feed"], "left").collect()  # a row for each day and feed
        stored = {r.feed: r.stored_rows for r in finished}  # after the last load with lines of the feed
        number = max(r.number for r in finished)
        loaded = []
        for day in days:
            rows = [r for r in found if r.day == day]
            stored |= {r.feed: stored[r.feed] + (r.accepted if r.feed == "orders" else r.more or 0) for r in rows}
            if rows:
                number += 1
                self._finish([(number, day, f"{batch}/day={day}", r.feed, r.lines, r.accepted, stored[r.feed]) for r in rows])
                loaded.append(day)
        return loaded

    def load_new_days(self, landing: DataFrame) -> list[dt.date]:
        """Loads every day with lines that wasn't loaded yet."""
        days = landing.select(utc_date(F.col("received_at")).alias("day")).distinct().collect()
        return self.load([r.day for r in days if r.day is not None], landing)


def run_nightly_feed_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Goes on from the tables under ``root``, or starts from the stored ones in a new folder."""
    t = Tables(spark, data_dir)
    tables = NightlyTables(spark, root or fresh_dir(spark, "nightly-load"))
    tables.start({"customers": t.customers, "products": t.products, "orders": t.order_lines, "orders_info": t.shipments})
    tables.load_new_days(t.landing)
    return tables.report()


def _keyed_rows_sql(feed: str, table: str, records: str) -> str:
    return f"""
SELECT d.load_date, '{feed}' AS feed,
       (SELECT COUNT(*) FROM {table}) + COALESCE(SUM(f.more), 0) AS stored_rows
FROM days d LEFT JOIN (
  SELECT day, 1 - COALESCE((SELECT COUNT(*) FROM {table} t WHERE t.id = r.id), 0) AS more
  FROM (SELECT id, MIN(CAST(timezone('UTC', received_at) AS DATE)) AS day FROM ({records}) AS a GROUP BY id) AS r) AS f
  ON f.day <= d.load_date
GROUP BY d.load_date"""


_ACCEPTED = {feed: f"SELECT * FROM ({strict_parse_sql(feed)}) AS s WHERE reason IS NULL" for feed in STRICT_FEEDS}
_ACCEPTED["orders_info"] = (f"SELECT p.*, l.received_at FROM ({permissive_sql('orders_info')}) AS p "
                            "JOIN landing_lines l USING (source_file, line_no) WHERE p.id IS NOT NULL")

NIGHTLY_FEED_LOAD_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS load_date FROM landing_lines),
taken AS ({" UNION ALL ".join(f"SELECT '{feed}' AS feed, CAST(timezone('UTC', received_at) AS DATE) AS load_date FROM ({sql}) AS t_{feed}"
                              for feed, sql in _ACCEPTED.items())}),
stored AS (
{_keyed_rows_sql("customers", "shop_customers", _ACCEPTED["customers"])}
UNION ALL
{_keyed_rows_sql("products", "catalog_products", _ACCEPTED["products"])}
UNION ALL
{_keyed_rows_sql("orders_info", "order_shipments", _ACCEPTED["orders_info"])}
UNION ALL
SELECT d.load_date, 'orders', (SELECT COUNT(*) FROM order_lines)
       + (SELECT COUNT(*) FROM taken t WHERE t.feed = 'orders' AND t.load_date <= d.load_date)
FROM days d)
SELECT l.load_date, l.feed, l.lines, COALESCE(t.accepted, 0) AS accepted, CAST(s.stored_rows AS BIGINT) AS stored_rows
FROM (SELECT CAST(timezone('UTC', received_at) AS DATE) AS load_date, feed, COUNT(*) AS lines FROM landing_lines GROUP BY ALL) AS l
LEFT JOIN (SELECT load_date, feed, COUNT(*) AS accepted FROM taken GROUP BY ALL) AS t USING (load_date, feed)
JOIN stored s USING (load_date, feed)
"""
