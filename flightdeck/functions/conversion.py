"""Rules that turn raw export text into typed values.

All rules are plain Spark column expressions, so they run inside whole-stage
code generation and never leave the JVM. Each rule is one anchored pattern
test followed by Spark's own cast, which keeps the per-row cost close to that
of reading the text.

* Ids: surrounding white space is removed; what is left must be an optional
  sign followed by ASCII digits whose value fits a 32-bit signed integer.
  Anything else (empty text, words, decimals such as ``1.9`` or ``12.0``,
  larger values) becomes null. Leading zeros are allowed.
* Dates: surrounding white space is removed; what is left must be a year,
  year-month or year-month-day (month and day with one or two digits, a
  missing part meaning 1) that forms a real calendar date, optionally followed
  by a space or ``T`` and a time of day. Anything else becomes null.
* Free text (countries, names): kept exactly as stored, except that an empty
  string becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EDGE_SPACE = r"^\s+|\s+$"
_BLANK = r"^\s*$"
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DATE_PART = r"[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?"
_TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?"
_DATE_TEXT = rf"^\s*{_DATE_PART}(?:[ T]{_TIME_OF_DAY})?\s*$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends of a text column."""
    return F.regexp_replace(_column(c), _EDGE_SPACE, "")


def is_missing_text(c: Column | str) -> Column:
    """True when the raw text is null or empty after trimming white space."""
    c = _column(c)
    return c.isNull() | c.rlike(_BLANK)


def to_int_id(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """Convert an id column to a 32-bit integer, null when it does not fit the rule.

    ``source_type`` is the column's type in the raw table; text and integral
    types are accepted.
    """
    c = _column(c)
    if source_type is None or isinstance(source_type, T.StringType):
        # The pattern admits only white space around the digits, which the
        # cast itself trims; the cast then rejects values beyond 32 bits.
        return F.when(c.rlike(_INT_TEXT), c.try_cast(T.IntegerType()))
    if isinstance(source_type, T.IntegralType):
        wide = c.cast(T.LongType())
        return F.when(wide.between(INT_MIN, INT_MAX), wide.cast(T.IntegerType()))
    raise TypeError(f"id columns must be text or integer, not {source_type.simpleString()}")


def to_flight_date(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """Convert a date column to ``DateType``, null when the text is not a real date."""
    c = _column(c)
    if isinstance(source_type, T.DateType):
        return c
    if isinstance(source_type, (T.TimestampType, T.TimestampNTZType)):
        return c.cast(T.DateType())
    # The pattern fixes the accepted shapes; the cast trims the white space,
    # drops the time of day, fills a missing month or day with 1 and rejects
    # impossible days such as 2017-02-30. It takes a time of day only after a
    # full date, so a shorter one is cut out and cast again.
    date_part = F.regexp_substr(c, F.lit(_DATE_PART)).try_cast(T.DateType())
    return F.when(c.rlike(_DATE_TEXT), F.coalesce(c.try_cast(T.DateType()), date_part))


def blank_to_null(c: Column | str) -> Column:
    """Keep text exactly as stored, but turn the empty string into null."""
    c = _column(c)
    return F.when(c != "", c)


def avoids(avoid: str, origin: str = "origin", destination: str = "destination") -> Column:
    """True when neither end of a leg is exactly ``avoid`` (case-sensitive, untrimmed).

    A null end never matches, so a leg with a null country and no avoided end
    counts as avoiding.
    """
    touches = (F.col(origin) == F.lit(avoid)) | (F.col(destination) == F.lit(avoid))
    return ~F.coalesce(touches, F.lit(False))
