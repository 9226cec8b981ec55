"""Money expressions.

Order lines carry no price: the amount of a line is its quantity times the
catalogue price, as DOUBLE, and NULL when either is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount(quantity: Column | str = "number_of_products", price: Column | str = "price") -> Column:
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("double") * p.cast("double")


def discounted(price: Column | str = "price", threshold: float = 50000.0, share: float = 10.0) -> Column:
    """``price`` less its ``share``-th part when it is strictly above ``threshold``, else NULL."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p > F.lit(threshold), p - p / F.lit(share))
