"""Merging feed records into a table, the latest record per key winning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(records: DataFrame, key: str, columns: Sequence[str],
                   order: Sequence[str] = ("received_at", "source_file", "line_no")) -> DataFrame:
    """One row per ``key``: the record that is largest by ``order``.

    ``max_by`` is a partial aggregate, so a key with many records is reduced
    map-side and never gathered into one task.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return records.groupBy(key).agg(picked.alias("_r")).select("_r.*")


def upsert(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``base`` without the keys present in ``updates``, plus ``updates``.

    ``updates`` must hold one row per key with ``base``'s columns.
    """
    kept = base.join(updates.select(key).distinct(), on=key, how="left_anti")
    return kept.unionByName(updates.select(*base.columns))
