"""Parsing raw feed lines into typed records.

A landing row holds one tab-separated line of an incoming feed file together
with its file, line number, feed name and arrival time.  Two policies turn
lines into records of the feed's schema:

* **strict** (:func:`parse_strict`): a line is accepted only when it has
  exactly the schema's number of fields and every typed field passes its
  exact test; otherwise it gets a reject reason, ``arity`` or ``type``.
* **permissive** (:func:`parse_permissive`): every non-blank line is kept;
  missing fields and values that fail their test become NULL.

Both are plain column expressions (split, regex tests, casts), so a feed of
any size is parsed inside generated code without Python workers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parse import convert, drop_trailing_cr, unquote
from tillroll.sources.schemas import FEEDS

FIELD_SEPARATOR = "\t"
REJECT_ARITY = "arity"
REJECT_TYPE = "type"
# Feeds whose lines are validated strictly on ingestion.
STRICT_FEEDS = ("orders", "customers", "products")
# Columns that identify and date a landing row.
LINEAGE = ("source_file", "line_no", "received_at")


def _type_name(data_type: T.DataType) -> str:
    return data_type.simpleString()


def _split(text: Column, separator: str) -> Column:
    """All tab-separated fields, empty ones kept, a trailing empty one included."""
    literal = "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E"  # no character has a special meaning
    return F.split(text, literal, -1)


def with_fields(df: DataFrame, line: str = "line", separator: str = FIELD_SEPARATOR) -> DataFrame:
    """Adds ``_fields``, the split of ``line``, computed once per row."""
    return df.withColumn("_fields", _split(F.col(line), separator))


def strict_columns(fields: Column, schema: T.StructType,
                   roll_over_dates: bool = False) -> tuple[list[Column], Column]:
    """Typed field columns and the reject reason of a line's ``fields`` under
    the strict rules.

    The reason is NULL for an accepted line, ``'arity'`` when the field count
    differs from the schema's (blank lines included) and ``'type'`` when a
    typed field fails its test.  ``roll_over_dates`` counts impossible days
    on from the first of the month instead of rejecting them.
    """
    values = []
    checks = []
    for i, field in enumerate(schema.fields):
        value = convert(F.get(fields, i), _type_name(field.dataType), roll_over_dates)
        values.append(value.alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            checks.append(value.isNotNull())
    typed_ok = reduce(lambda a, b: a & b, checks) if checks else F.lit(True)
    reason = (F.when(F.size(fields) != len(schema.fields), F.lit(REJECT_ARITY))
              .when(~typed_ok, F.lit(REJECT_TYPE)))
    return values, reason


def parse_strict(landing: DataFrame, feed: str, keep: tuple[str, ...] = LINEAGE,
                 roll_over_dates: bool = False, separator: str = FIELD_SEPARATOR) -> DataFrame:
    """Rows of ``feed`` with typed fields and ``reject_reason`` (NULL when accepted).

    Returns ``keep`` lineage columns, the feed schema's columns, the original
    ``line`` and ``reject_reason``.
    """
    schema = FEEDS[feed]
    values, reason = strict_columns(F.col("_fields"), schema, roll_over_dates)
    split = with_fields(landing.where(F.col("feed") == feed).select(*keep, "line"), separator=separator)
    return split.select(*keep, *values, "line", reason.alias("reject_reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason", "line")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull())


def reject_reason_any_feed(feed: Column, fields: Column) -> Column:
    """Strict reject reason of a line's ``fields`` for whichever strict feed it
    belongs to; NULL for accepted lines and for feeds not validated strictly."""
    result = None
    for name in STRICT_FEEDS:
        _, reason = strict_columns(fields, FEEDS[name])
        result = F.when(feed == name, reason) if result is None else result.when(feed == name, reason)
    return result


def parse_permissive(landing: DataFrame, feed: str, keep: tuple[str, ...] = LINEAGE,
                     separator: str = FIELD_SEPARATOR) -> DataFrame:
    """Every non-blank line of ``feed`` bound by position to the feed schema.

    A trailing carriage return is dropped and a line that is then empty is
    skipped.  Fields wholly enclosed in double quotes lose them, empty fields
    are NULL, missing fields are NULL, extra fields are ignored, and a number
    or date that fails its strict test is NULL.  Bad values never drop a row.
    """
    schema = FEEDS[feed]
    body = drop_trailing_cr(F.col("line"))
    fields = F.col("_fields")
    cleaned = []
    for i, field in enumerate(schema.fields):
        raw = unquote(F.get(fields, i))
        cleaned.append(F.when(raw != "", raw).alias(field.name))
    values = [convert(F.col(f.name), _type_name(f.dataType)).alias(f.name) for f in schema.fields]
    split = with_fields(landing.where(F.col("feed") == feed)
                        .select(*keep, body.alias("_body"))
                        .where(F.col("_body") != ""), "_body", separator)
    return split.select(*keep, *cleaned).select(*keep, *values)
