"""Erasing deleted customers from every table that names them."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import stored
from tillroll.operators.store import write_table
from tillroll.session import fresh_dir
from tillroll.sources.tables import Tables

ERASED_STATUS = "deleted"


def erased_ids(customers: DataFrame, status: str = ERASED_STATUS) -> DataFrame:
    """Ids with any register row of this status, whatever its case and the white space around it."""
    bare = F.lower(F.regexp_replace("status", r"(?U)\A\s+|\s+\z", ""))
    return customers.where(bare == status).select("id").distinct()


def _digits(number: Column) -> Column:
    return F.ltrim(number.cast("string"), F.lit("-"))


def ids_in_lines(landing: DataFrame, ids: DataFrame) -> DataFrame:
    """``source_file``, ``line_no`` and ``id`` for each id whose digits stand by themselves in a line.

    Each line is cut into its runs of digits, which are then joined with the ids.
    """
    runs = landing.select("source_file", "line_no", F.explode(F.array_distinct(
        F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))).alias("digits"))
    return runs.join(ids.withColumn("digits", _digits(F.col("id"))), "digits").select("source_file", "line_no", "id")


def without_customer(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``lines`` with ``customer_id`` NULL where it is one of ``ids``; every row stays."""
    erased = ids.select(F.col("id").alias("customer_id"), F.lit(True).alias("erased"))
    return (lines.join(erased, "customer_id", "left")
            .withColumn("customer_id", F.when(F.col("erased").isNull(), F.col("customer_id"))).select(*lines.columns))


def erase_customers(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes the four tables without deleted customers below ``root``, and what was erased.

    ``tables`` holds ``shop_customers``, ``order_lines``, ``checkout_lines`` and
    ``landing_lines``.  Register rows and landing lines of such customers go,
    order and checkout lines lose their customer, so that sales figures stay.
    The written tables are read again, and an id that is still there is an error.

    Returns one row per erased id with the rows removed or changed in each table.
    """
    customers, landing = tables["shop_customers"], tables["landing_lines"]
    ids = stored(erased_ids(customers), "erased-ids")
    found = stored(ids_in_lines(landing, ids), "erased-lines")
    after = {"shop_customers": customers.join(ids, "id", "left_anti").select(*customers.columns),
             "order_lines": without_customer(tables["order_lines"], ids),
             "checkout_lines": without_customer(tables["checkout_lines"], ids),
             "landing_lines": landing.join(found.select("source_file", "line_no").distinct(), ["source_file", "line_no"], "left_anti")
             .select(*landing.columns)}
    for name, table in after.items():
        write_table(table, posixpath.join(root, f"{name}.parquet"))
    check_erased(ids, {name: ids.sparkSession.read.schema(table.schema).parquet(posixpath.join(root, f"{name}.parquet"))
                       for name, table in after.items()})
    counted = {"register_rows": customers.select("id"), "order_lines": tables["order_lines"].select(F.col("customer_id").alias("id")),
               "checkout_lines": tables["checkout_lines"].select(F.col("customer_id").alias("id")), "landing_lines": found.select("id")}
    report = ids
    for column, rows in counted.items():
        counts = rows.join(ids, "id", "left_semi").groupBy("id").agg(F.count("*").alias(column))
        report = report.join(counts, "id", "left").withColumn(column, F.coalesce(column, F.lit(0)))
    path = write_table(report, posixpath.join(root, "erased.parquet"))
    return ids.sparkSession.read.schema(report.schema).parquet(path)


def check_erased(ids: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Raises an error if one of ``ids`` is still in any of the four tables."""
    left = {"shop_customers": tables["shop_customers"].select("id"), "landing_lines": ids_in_lines(tables["landing_lines"], ids).select("id"),
            **{name: tables[name].select(F.col("customer_id").alias("id")) for name in ("order_lines", "checkout_lines")}}
    for name, rows in left.items():
        if not rows.join(ids, "id", "left_semi").isEmpty():
            raise ValueError(f"{name} still names erased customers")


def run_erase_deleted_customers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the tables after the erasure below ``root`` (default: a new folder) and returns the record of it."""
    t = Tables(spark, data_dir)
    return erase_customers({"shop_customers": t.customers, "order_lines": t.order_lines, "checkout_lines": t.checkout,
                            "landing_lines": t.landing}, root or fresh_dir(spark, "erasure"))


ERASE_DELETED_CUSTOMERS_SQL = r"""
WITH ids AS (SELECT DISTINCT id FROM shop_customers WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'deleted')
SELECT id, (SELECT COUNT(*) FROM shop_customers c WHERE c.id = ids.id) AS register_rows,
       (SELECT COUNT(*) FROM order_lines o WHERE o.customer_id = ids.id) AS order_lines,
       (SELECT COUNT(*) FROM checkout_lines o WHERE o.customer_id = ids.id) AS checkout_lines,
       COALESCE(n, 0) AS landing_lines
FROM ids LEFT JOIN (
  SELECT run, COUNT(*) AS n
  FROM (SELECT UNNEST(list_distinct(regexp_extract_all(line, '[0-9]+'))) AS run FROM landing_lines) AS r GROUP BY run) AS found
  ON found.run = CAST(ids.id AS VARCHAR)
"""
