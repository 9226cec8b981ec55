"""Strict tests and conversions for text fields of feed lines.

Spark's ``try_cast`` alone is too lenient for feed validation: it trims
spaces, reads ``inf`` and ``1.5d`` as doubles and takes ``2019-01-05 10:00``
as a date.  Each conversion therefore first checks the exact shape of the
text with a regular expression anchored by ``\\A`` and ``\\z`` (``$`` would
also match before a trailing carriage return) and only then casts, so a
value either fits exactly or becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Four-digit year, one- or two-digit month and day.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Optional sign, digits with an optional fraction or a fraction alone,
# optional exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The only spellings of special double values that are accepted.
SPECIAL_DOUBLES = ("NaN", "Infinity", "+Infinity", "-Infinity")


def strict_long(text: Column) -> Column:
    """BIGINT when ``text`` is a signed integer that fits 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """INT when ``text`` is a signed integer that fits 32 bits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """DOUBLE when ``text`` is a decimal number or a named special value, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT) | text.isin(*SPECIAL_DOUBLES), text.try_cast("double"))


def strict_date(text: Column, roll_over: bool = False) -> Column:
    """DATE when ``text`` is ``yyyy-m-d`` naming a real calendar day, else NULL.

    Impossible days such as ``2019-02-30`` give NULL.  With ``roll_over`` they
    are counted on from the first of the month instead (``2019-02-30`` is
    ``2019-03-02``, ``2019-06-31`` is ``2019-07-01``), as lenient date parsers
    do; months outside 1..12 and days outside 1..31 stay NULL.
    """
    if not roll_over:
        return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
    parts = F.split(text, "-")
    year, month, day = (F.get(parts, i).try_cast("int") for i in range(3))
    first = F.make_date(year, month, F.lit(1))
    in_range = month.between(1, 12) & day.between(1, 31)
    return F.when(text.rlike(DATE_TEXT) & in_range, F.date_add(first, day - 1))


def text_field(text: Column) -> Column:
    """Text fields are kept exactly as received."""
    return text


# Field kind -> strict conversion.
CONVERTERS = {
    "bigint": strict_long,
    "int": strict_int,
    "double": strict_double,
    "date": strict_date,
    "string": text_field,
}


def convert(text: Column, type_name: str, roll_over_dates: bool = False) -> Column:
    """Converts ``text`` to the Spark type named ``type_name`` by the strict rules."""
    if type_name == "date":
        return strict_date(text, roll_over_dates)
    return CONVERTERS[type_name](text)


def unquote(text: Column) -> Column:
    """Removes one pair of double quotes that wholly encloses the text."""
    return F.when(text.rlike(r'(?s)\A".*"\z'), F.regexp_extract(text, r'(?s)\A"(.*)"\z', 1)).otherwise(text)


def drop_trailing_cr(text: Column) -> Column:
    """Removes a single carriage return at the very end of the text."""
    return F.regexp_replace(text, r"\r\z", "")
