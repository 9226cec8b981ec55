"""Ingesting the landing feed: strict parsing, quarantine, permissive scans
and per-file and per-feed reports.

Strict ingestion writes one table per run, partitioned by ``outcome``
(``accepted``, ``arity`` or ``type``), in a single pass over the landing
rows: accepted records and quarantined lines come from the same scan and the
reports read only the partitions they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.store import write_table
from tillroll.session import fresh_dir
from tillroll.sources.feed import (FIELD_SEPARATOR, STRICT_FEEDS, accepted, parse_permissive, parse_strict,
                                   reject_reason_any_feed, with_fields)
from tillroll.sources.schemas import FEEDS
from tillroll.sources.tables import Tables

ACCEPTED = "accepted"


def ingest_strict(landing: DataFrame, feed: str) -> DataFrame:
    """Accepted records of ``feed``: ``source_file``, ``line_no`` and the typed columns."""
    return accepted(parse_strict(landing, feed, keep=("source_file", "line_no")))


def quarantine_rejected_lines(landing: DataFrame, feeds=STRICT_FEEDS) -> DataFrame:
    """Every landing row of ``feeds`` rejected by strict parsing, with its reason."""
    reason = reject_reason_any_feed(F.col("feed"), F.col("_fields"))
    return (with_fields(landing.where(F.col("feed").isin(*feeds)))
            .select("source_file", "line_no", "feed", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def ingest_reject_counts(landing: DataFrame, feeds=STRICT_FEEDS) -> DataFrame:
    """Per strict feed: lines accepted, rejected for a bad value and for field count."""
    reason = reject_reason_any_feed(F.col("feed"), F.col("_fields"))
    return (with_fields(landing.where(F.col("feed").isin(*feeds)).select("feed", "line"))
            .select("feed", reason.alias("reason"))
            .groupBy("feed")
            .agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                 F.count_if(F.col("reason") == "type").alias("rejected_type"),
                 F.count_if(F.col("reason") == "arity").alias("rejected_arity")))


def landing_file_summary(landing: DataFrame) -> DataFrame:
    """Per landing file: feed, line count, last line number, arrival window and
    strictly rejected lines (NULL for feeds that are not parsed strictly)."""
    reason = reject_reason_any_feed(F.col("feed"), F.col("_fields"))
    feed = F.min("feed")
    return (with_fields(landing)
            .select("source_file", "feed", "line_no", "received_at", reason.alias("reason"))
            .groupBy("source_file")
            .agg(feed.alias("feed"),
                 F.count(F.lit(1)).alias("lines"),
                 F.max("line_no").alias("last_line_no"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.when(feed.isin(*STRICT_FEEDS), F.count_if(F.col("reason").isNotNull()))
                 .cast("bigint").alias("rejected")))


def scan_permissive(landing: DataFrame, feed: str) -> DataFrame:
    """Every non-blank line of ``feed`` with the feed schema, bad values NULL."""
    return parse_permissive(landing, feed, keep=("source_file", "line_no"))


# --- writing ingestion results ----------------------------------------------

def _ingested_schema(feed: str) -> T.StructType:
    """Columns of a written ingestion table; without any line it has no file to show them."""
    lineage = T.StructType().add("source_file", "string").add("line_no", "long").add("received_at", "timestamp")
    return T.StructType([*lineage, *FEEDS[feed]]).add("line", "string").add("outcome", "string")


def ingest_to_table(landing: DataFrame, feed: str, path: str, separator: str = FIELD_SEPARATOR) -> str:
    """Parses ``feed`` strictly and writes every row once to ``path``,
    partitioned by ``outcome``: accepted records with their typed columns,
    rejected ones with their original line and reason."""
    parsed = parse_strict(landing, feed, keep=("source_file", "line_no", "received_at"), separator=separator)
    out = (parsed.withColumn("outcome", F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED)))
           .withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line"))).drop("reject_reason"))
    return write_table(out, path, partition_by=["outcome"])


def read_accepted(spark: SparkSession, path: str, feed: str) -> DataFrame:
    columns = ["source_file", "line_no", *FEEDS[feed].fieldNames()]
    return spark.read.schema(_ingested_schema(feed)).parquet(path).where(F.col("outcome") == ACCEPTED).select(*columns)


def read_quarantined(spark: SparkSession, path: str, feed: str) -> DataFrame:
    return (spark.read.schema(_ingested_schema(feed)).parquet(path).where(F.col("outcome") != ACCEPTED)
            .select("source_file", "line_no", "received_at", "line", F.col("outcome").alias("reason")))


def outcome_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per outcome of a written ingestion table (reads partition metadata
    and one column only)."""
    return spark.read.schema("outcome string").parquet(path).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def ingest(landing: DataFrame, feed: str, separator: str = FIELD_SEPARATOR) -> DataFrame:
    """Ingests ``feed`` into a fresh table under the shared folder, where rejected
    lines stay with their reason, and returns its accepted records."""
    spark = landing.sparkSession
    path = fresh_dir(spark, f"ingest-{feed}")
    ingest_to_table(landing, feed, path, separator)
    return read_accepted(spark, path, feed)


def run_ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Ingests ``feed`` from the landing table into a fresh table under the
    shared folder and returns its accepted records."""
    return ingest(Tables(spark, data_dir).landing, feed)


def run_ingest_orders_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, "orders")


def run_ingest_customers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, "customers")


def run_ingest_products_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ingest(spark, data_dir, "products")


def run_quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantined lines to their own table and returns it."""
    path = fresh_dir(spark, "quarantine")
    write_table(quarantine_rejected_lines(Tables(spark, data_dir).landing), path)
    return spark.read.parquet(path)


def run_ingest_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_reject_counts(Tables(spark, data_dir).landing)


def run_landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_file_summary(Tables(spark, data_dir).landing)


def run_scan_orders_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_permissive(Tables(spark, data_dir).landing, "orders")


def run_scan_customers_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_permissive(Tables(spark, data_dir).landing, "customers")


def run_scan_products_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_permissive(Tables(spark, data_dir).landing, "products")


def run_scan_shipments_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_permissive(Tables(spark, data_dir).landing, "orders_info")


# --- SQL statements of the same results --------------------------------------

_INTEGER_RE = "[+-]?[0-9]+"
_DATE_RE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_value(field: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.LongType):
        return f"CASE WHEN regexp_full_match({field}, '{_INTEGER_RE}') THEN try_cast({field} AS BIGINT) END"
    if isinstance(data_type, T.IntegerType):
        return f"CASE WHEN regexp_full_match({field}, '{_INTEGER_RE}') THEN try_cast({field} AS INTEGER) END"
    if isinstance(data_type, T.DoubleType):
        return (f"CASE WHEN regexp_full_match({field}, '{_DECIMAL_RE}') "
                f"OR {field} IN ('NaN', 'Infinity', '+Infinity', '-Infinity') "
                f"THEN try_cast({field} AS DOUBLE) END")
    if isinstance(data_type, T.DateType):
        return f"CASE WHEN regexp_full_match({field}, '{_DATE_RE}') THEN try_cast({field} AS DATE) END"
    return field


def strict_parse_sql(feed: str) -> str:
    """SQL giving every landing row of ``feed`` with typed fields and ``reason``."""
    schema = FEEDS[feed]
    values = ",\n    ".join(f"{_sql_value(f'f[{i + 1}]', fld.dataType)} AS {fld.name}"
                             for i, fld in enumerate(schema.fields))
    typed = [fld.name for fld in schema.fields if not isinstance(fld.dataType, T.StringType)]
    ok = " AND ".join(f"{n} IS NOT NULL" for n in typed)
    return f"""
SELECT *, CASE WHEN n <> {len(schema.fields)} THEN 'arity' WHEN NOT ({ok}) THEN 'type' END AS reason
FROM (
  SELECT source_file, line_no, feed, received_at, line, len(f) AS n,
    {values}
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM landing_lines WHERE feed = '{feed}') AS l
) AS p"""


def strict_accepted_sql(feed: str) -> str:
    columns = ", ".join(["source_file", "line_no", *FEEDS[feed].fieldNames()])
    return f"SELECT {columns} FROM ({strict_parse_sql(feed)}) AS s WHERE reason IS NULL"


def permissive_sql(feed: str) -> str:
    schema = FEEDS[feed]
    values = ",\n    ".join(
        f"{_sql_value(f'u{i + 1}', fld.dataType)} AS {fld.name}" for i, fld in enumerate(schema.fields))
    unquoted = ",\n    ".join(
        f"NULLIF(CASE WHEN regexp_full_match(f[{i + 1}], '(?s)\".*\"') "
        f"THEN substr(f[{i + 1}], 2, length(f[{i + 1}]) - 2) ELSE f[{i + 1}] END, '') AS u{i + 1}"
        for i in range(len(schema.fields)))
    return f"""
SELECT source_file, line_no,
    {values}
FROM (
  SELECT source_file, line_no,
    {unquoted}
  FROM (SELECT source_file, line_no, string_split(body, chr(9)) AS f
        FROM (SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS body
              FROM landing_lines WHERE feed = '{feed}') AS b
        WHERE body <> '') AS l
) AS u"""


INGEST_ORDERS_STRICT_SQL = strict_accepted_sql("orders")
INGEST_CUSTOMERS_STRICT_SQL = strict_accepted_sql("customers")
INGEST_PRODUCTS_STRICT_SQL = strict_accepted_sql("products")

QUARANTINE_REJECTED_LINES_SQL = " UNION ALL ".join(
    f"SELECT source_file, line_no, feed, line, reason FROM ({strict_parse_sql(feed)}) AS q{i} WHERE reason IS NOT NULL"
    for i, feed in enumerate(STRICT_FEEDS))

INGEST_REJECT_COUNTS_SQL = f"""
SELECT feed,
       COUNT(*) FILTER (WHERE reason IS NULL) AS accepted,
       COUNT(*) FILTER (WHERE reason = 'type') AS rejected_type,
       COUNT(*) FILTER (WHERE reason = 'arity') AS rejected_arity
FROM ({" UNION ALL ".join(f"SELECT feed, reason FROM ({strict_parse_sql(f)}) AS c{i}"
                          for i, f in enumerate(STRICT_FEEDS))}) AS r
GROUP BY feed
"""

LANDING_FILE_SUMMARY_SQL = f"""
WITH reasons AS (
  {" UNION ALL ".join(f"SELECT source_file, line_no, reason FROM ({strict_parse_sql(f)}) AS c{i}"
                      for i, f in enumerate(STRICT_FEEDS))})
SELECT l.source_file, MIN(l.feed) AS feed, COUNT(*) AS lines, MAX(l.line_no) AS last_line_no,
       MIN(l.received_at) AS first_received_at, MAX(l.received_at) AS last_received_at,
       CASE WHEN MIN(l.feed) IN ('orders', 'customers', 'products')
            THEN COUNT(*) FILTER (WHERE r.reason IS NOT NULL) END AS rejected
FROM landing_lines l
LEFT JOIN (SELECT DISTINCT source_file, line_no, reason FROM reasons) r
  ON l.source_file = r.source_file AND l.line_no = r.line_no
GROUP BY l.source_file
"""

SCAN_ORDERS_PERMISSIVE_SQL = permissive_sql("orders")
SCAN_CUSTOMERS_PERMISSIVE_SQL = permissive_sql("customers")
SCAN_PRODUCTS_PERMISSIVE_SQL = permissive_sql("products")
SCAN_SHIPMENTS_PERMISSIVE_SQL = permissive_sql("orders_info")


# --- feed file checks --------------------------------------------------------------

RESEND_SUFFIX = "-resend.tsv"
LATE_AFTER_DAYS = 7


def resent_feed_files(landing: DataFrame, suffix: str = RESEND_SUFFIX) -> DataFrame:
    """Per file delivered again under a name ending in ``suffix``: its original,
    both line counts, how many lines equal the original's line of the same
    number, and whether the two files are identical."""
    original_name = F.concat(F.expr(f"substring(source_file, 1, length(source_file) - {len(suffix)})"), F.lit(".tsv"))
    resent = (landing.where(F.col("source_file").endswith(suffix))
              .select("source_file", original_name.alias("original_file"), "line_no", "line"))
    originals = landing.select(F.col("source_file").alias("original_file"), "line_no",
                               F.col("line").alias("original_line"))
    matched = resent.join(originals, ["original_file", "line_no"], "left")
    per_file = (matched.groupBy("source_file", "original_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("line") == F.col("original_line")).alias("matching_lines")))
    original_sizes = (landing.groupBy(F.col("source_file").alias("original_file"))
                      .agg(F.count(F.lit(1)).alias("original_lines")))
    return (per_file.join(original_sizes, "original_file", "left")
            .select("source_file", "original_file", "lines", "original_lines", "matching_lines",
                    F.coalesce((F.col("lines") == F.col("original_lines"))
                               & (F.col("matching_lines") == F.col("lines")), F.lit(False)).alias("identical")))


def feed_lateness_by_file(landing: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order feed file: accepted lines, lines arriving more than
    ``late_after_days`` after their order date, and the largest lag in days."""
    records = accepted(parse_strict(landing, "orders"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    lag = F.datediff(utc_day, F.col("order_date"))
    return (records.select("source_file", lag.alias("lag_days"))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("accepted_lines"),
                 F.count_if(F.col("lag_days") > late_after_days).alias("late_lines"),
                 F.max("lag_days").alias("max_lag_days")))


def run_resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return resent_feed_files(Tables(spark, data_dir).landing)


def run_feed_lateness_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lateness_by_file(Tables(spark, data_dir).landing)


RESENT_FEED_FILES_SQL = """
WITH r AS (SELECT source_file, substr(source_file, 1, length(source_file) - 11) || '.tsv' AS original_file,
                  line_no, line
           FROM landing_lines WHERE suffix(source_file, '-resend.tsv')),
m AS (SELECT r.source_file, r.original_file, COUNT(*) AS lines,
             COUNT(*) FILTER (WHERE r.line = o.line) AS matching_lines
      FROM r LEFT JOIN landing_lines o ON o.source_file = r.original_file AND o.line_no = r.line_no
      GROUP BY r.source_file, r.original_file),
s AS (SELECT source_file AS original_file, COUNT(*) AS original_lines FROM landing_lines GROUP BY source_file)
SELECT m.source_file, m.original_file, m.lines, s.original_lines, m.matching_lines,
       COALESCE(m.lines = s.original_lines AND m.matching_lines = m.lines, FALSE) AS identical
FROM m LEFT JOIN s USING (original_file)
"""

FEED_LATENESS_BY_FILE_SQL = f"""
SELECT source_file, COUNT(*) AS accepted_lines,
       COUNT(*) FILTER (WHERE lag_days > 7) AS late_lines, MAX(lag_days) AS max_lag_days
FROM (SELECT source_file,
             CAST(date_diff('day', order_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS lag_days
      FROM ({strict_parse_sql('orders')}) AS s WHERE reason IS NULL) AS l
GROUP BY source_file
"""
