"""Enriching order lines with register and catalogue columns.

Dimension tables grow with the business, so no join here is forced to
broadcast.  Spark broadcasts a side only when its estimated size, or its
measured size at run time under adaptive execution, is below
``spark.sql.autoBroadcastJoinThreshold``; larger sides get a shuffle join
whose hot keys (the wholesale customer, best-selling products) adaptive
execution splits.  Callers that know a side is small pass ``broadcast=True``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Row bound under which a dimension may be broadcast by ``broadcast_if_bounded``.
BROADCAST_MAX_ROWS = 2_000_000
# Rows that one task groups, see ``in_bounded_parts``.
MAX_PART_ROWS = 500_000


def _maybe_broadcast(df: DataFrame, broadcast: bool) -> DataFrame:
    return F.broadcast(df) if broadcast else df


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it provably holds at most ``max_rows`` rows.

    The proof is a distributed count (a partial aggregate; for a Parquet table
    without filters it is answered from file metadata), so it costs little
    even on a large table.  Larger tables are joined by shuffle, as the
    side that is hashed: sorting both sides would hold each task's share of the
    fact table in memory, hashing only its share of the dimension.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df.hint("shuffle_hash")


def in_bounded_parts(df: DataFrame, rows: int, *keys: str, max_rows: int | None = None) -> DataFrame:
    """``df``, of about ``rows`` rows, partitioned by ``keys`` into parts of about ``max_rows``.

    The number of parts grows with the data, so a grouping by ``keys`` (and
    more) needs the same memory per task at every size.  Without it, adaptive
    execution merges partitions by their compressed bytes, which may hold
    millions of groups.
    """
    parts = math.ceil(rows / (max_rows or MAX_PART_ROWS))
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)


def dimension(df: DataFrame, key_as: str, columns: dict[str, str]) -> DataFrame:
    """Selects ``id`` as ``key_as`` and renames ``columns`` (old -> new) so
    joined columns never clash with the fact table's."""
    return df.select(F.col("id").alias(key_as), *[F.col(o).alias(n) for o, n in columns.items()])


def join_dimension(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   broadcast: bool = False) -> DataFrame:
    """Equi-joins ``facts`` to ``dim`` on ``key``.  A NULL key matches nothing;
    a repeated dimension row matches again."""
    return facts.join(_maybe_broadcast(dim, broadcast), on=key, how=how)


def with_customer(lines: DataFrame, customers: DataFrame, columns: dict[str, str],
                  how: str = "inner", broadcast: bool = False) -> DataFrame:
    return join_dimension(lines, dimension(customers, "customer_id", columns), "customer_id", how, broadcast)


def with_product(lines: DataFrame, products: DataFrame, columns: dict[str, str],
                 how: str = "inner", broadcast: bool = False) -> DataFrame:
    return join_dimension(lines, dimension(products, "product_id", columns), "product_id", how, broadcast)


def prices_by_product(products: DataFrame) -> DataFrame:
    """One row per catalogue id: ``price_total`` = sum of its non-NULL prices,
    ``catalog_rows`` = its number of rows.

    For sums over "every matching catalogue row", ``quantity * price_total``
    equals the sum of the per-row amounts, so joining this instead of the raw
    catalogue never multiplies order lines (repeated ids cannot turn a hot
    product into several hot join outputs).
    """
    return (products.groupBy(F.col("id").alias("product_id"))
            .agg(F.sum("price").alias("price_total"), F.count(F.lit(1)).alias("catalog_rows")))


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column``; aggregated map-side before the
    shuffle, so a semi or anti join against it ships one row per key."""
    return df.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull()).distinct()
