"""Device type derived from a product name by ordered rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device type rules for the catalogue: (case-sensitive substring of the
# product name, type), tried in this order; the first match wins.
DEVICE_TYPE_RULES = (
    ("Phone", "phone"),
    ("Tab", "tablet"),
    ("Book", "pc"),
    ("Pod", "smart pod"),
    ("Buds", "headphones"),
)


def classify_by_rules(name: Column, rules: Sequence[tuple[str, str]] = DEVICE_TYPE_RULES,
                      *, regex: bool = False, default: str | None = None) -> Column:
    """Label of the first rule whose pattern occurs in ``name``.

    Patterns are literal substrings, or Java regular expressions searched
    anywhere in the text when ``regex`` is true.  No match gives ``default``;
    a NULL name gives NULL.  The result is one CASE expression, evaluated
    inside generated code.
    """
    result = None
    for pattern, label in rules:
        test = name.rlike(pattern) if regex else name.contains(pattern)
        result = F.when(test, F.lit(label)) if result is None else result.when(test, F.lit(label))
    if result is None:
        return F.lit(default).cast("string")
    if default is not None:
        result = result.otherwise(F.when(name.isNotNull(), F.lit(default)))
    return result


def device_type(name: Column) -> Column:
    """The catalogue's device type of a product name."""
    return classify_by_rules(name, DEVICE_TYPE_RULES)
