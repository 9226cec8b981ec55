"""Ranking and running totals that stay parallel under hot keys.

A window puts every row of a partition key into one task.  That is the
fastest plan for ordinary groups, but a group holding a large share of all
rows (one customer with a third of the lines) would make one task the whole
job.  These operators therefore count rows per group first (a partial
aggregate): groups up to ``hot_rows`` rows take a plain window; larger groups
are aggregated to one row per distinct ordering value (combined map-side), the
window runs over those few rows, and the result is joined back, a join that
adaptive execution splits.  The set of hot groups is broadcast only when its
size is proven bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.enrich import BROADCAST_MAX_ROWS

# Rows a single window task may hold for one group before the group is
# handled by aggregation and join instead.
HOT_GROUP_ROWS = 1_000_000


def split_hot_groups(df: DataFrame, group_cols: Sequence[str], hot_rows: int = HOT_GROUP_ROWS,
                     sizes: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """(rows of groups with at most ``hot_rows`` rows, rows of larger groups or None).

    ``sizes`` may give an upper bound of the rows of each group, or of each
    coarser group keyed by some of ``group_cols`` (columns ``_rows`` and the
    keys), that is cheaper to compute than counting ``df``.  Runs one job: the
    hot groups are counted to decide how to split.  Rows with a NULL key never
    match a hot group and stay with the ordinary rows.
    """
    group_cols = list(group_cols)
    if sizes is None:
        sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    keys = [c for c in group_cols if c in sizes.columns]
    hot = sizes.where(F.col("_rows") > hot_rows).select(*keys)
    hot_groups = hot.count()
    if hot_groups == 0:
        return df, None
    if hot_groups <= BROADCAST_MAX_ROWS:
        hot = F.broadcast(hot)
    return (df.join(hot, keys, "left_anti").select(*df.columns),
            df.join(hot, keys, "left_semi"))


def _rank_by_counting(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str) -> DataFrame:
    keys = {c: f"_k_{c}" for c in group_cols}
    counts = (df.groupBy(*[F.col(c).alias(k) for c, k in keys.items()], F.col(value_col).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    w = (Window.partitionBy(*keys.values()).orderBy(F.col("_v").desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*keys.values(), "_v",
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    cond = [F.col(c) == F.col(k) for c, k in keys.items()] + [F.col(value_col).eqNullSafe(F.col("_v"))]
    return df.join(ranks, cond, "inner").drop(*keys.values(), "_v")


def rank_descending(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    rank_col: str = "rank", hot_rows: int = HOT_GROUP_ROWS,
                    sizes: DataFrame | None = None) -> DataFrame:
    """Adds ``rank_col`` = 1 + number of rows of the same group with a strictly
    larger non-NULL ``value_col``; NULL values rank after all numbers.

    Same result as ``rank()`` over ``value_col DESC NULLS LAST``; groups above
    ``hot_rows`` rows are ranked by counting rows per distinct value.
    """
    group_cols = list(group_cols)
    ordinary, hot = split_hot_groups(df, group_cols, hot_rows, sizes)
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc_nulls_last())
    ranked = ordinary.withColumn(rank_col, F.rank().over(w).cast("int"))
    if hot is None:
        return ranked
    return ranked.unionByName(_rank_by_counting(hot, group_cols, value_col, rank_col))


def _running_total_by_value(df: DataFrame, group_cols: list[str], value_col: str, total_col: str) -> DataFrame:
    per_value = (df.where(F.col(value_col).isNotNull())
                 .groupBy(*group_cols, value_col)
                 .agg(F.sum(value_col).cast("bigint").alias("_s")))
    w = (Window.partitionBy(*group_cols).orderBy(value_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = per_value.select(*group_cols, value_col, F.sum("_s").over(w).cast("bigint").alias(total_col))
    return df.join(totals, on=[*group_cols, value_col], how="left").select(*df.columns, total_col)


def running_total_with_ties(df: DataFrame, group_cols: Sequence[str], value_col: str,
                            total_col: str = "running_total", hot_rows: int = HOT_GROUP_ROWS,
                            sizes: DataFrame | None = None) -> DataFrame:
    """Adds ``total_col`` = sum of ``value_col`` over rows of the same group whose
    value is non-NULL and at most this row's; equal values share a total, as
    under a RANGE frame.  NULL for rows whose value is NULL.
    """
    group_cols = list(group_cols)
    ordinary, hot = split_hot_groups(df, group_cols, hot_rows, sizes)
    w = (Window.partitionBy(*group_cols).orderBy(value_col)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = ordinary.withColumn(
        total_col, F.when(F.col(value_col).isNotNull(), F.sum(value_col).over(w)).cast("bigint"))
    if hot is None:
        return running
    return running.unionByName(_running_total_by_value(hot, group_cols, value_col, total_col))


def top_per_group(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows whose ``value_col`` is the largest of their group, ties kept.

    NULL values win only when the whole group is NULL.  Uses a grouped max
    (partial aggregation) and a join instead of ranking every row.
    """
    group_cols = list(group_cols)
    best = df.groupBy(*group_cols).agg(F.max(value_col).alias("_best"))
    return (df.join(best, on=group_cols, how="inner")
            .where(F.col(value_col).eqNullSafe(F.col("_best")))
            .drop("_best"))
