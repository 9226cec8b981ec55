"""Turning shipment milestone dates into validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (status, start milestone, end milestone) of each period, in order.
SHIPMENT_PERIODS = (
    ("transfer", "departure_date", "transfer_date"),
    ("delivered", "transfer_date", "delivery_date"),
)


def milestone_periods(df: DataFrame, carry: Sequence[str],
                      periods: Sequence[tuple[str, str, str]] = SHIPMENT_PERIODS) -> DataFrame:
    """One row per input row and period: ``carry`` columns, ``effective_date``,
    ``expiration_date`` and ``status``.  NULL dates pass through.

    Packs each period into a struct, builds an array of them and inlines it,
    a single generate step with no shuffle.
    """
    structs = [F.struct(*[F.col(c) for c in carry],
                        F.col(start).alias("effective_date"),
                        F.col(end).alias("expiration_date"),
                        F.lit(status).alias("status"))
               for status, start, end in periods]
    return df.select(F.inline(F.array(*structs)))
