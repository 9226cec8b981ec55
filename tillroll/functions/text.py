"""Rendering result rows as labelled report lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def labelled_line(parts: Sequence[tuple[str, Column | str]], null_text: str = "null") -> Column:
    """Concatenates ``label`` + value pairs into one line.

    Values are rendered with Spark's string cast (integers in plain decimal
    with a leading '-' when negative); NULL renders as ``null_text``.
    """
    pieces = []
    for label, value in parts:
        col = F.col(value) if isinstance(value, str) else value
        pieces.append(F.lit(label))
        pieces.append(F.coalesce(col.cast("string"), F.lit(null_text)))
    return F.concat(*pieces)
