"""Expressions that read fields of a pipe-separated wire record.

Spark's own casts are more lenient than the wire format allows (for example
``CAST('1d' AS FLOAT)`` is 1.0 and ``CAST(' 2 ' AS INT)`` is 2), so every number
is checked against an explicit pattern before it is cast.  Failed reads give
NULL instead of raising, which lets bad records go to a quarantine instead of
failing a whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.schemas import WIRE_TIME_PATTERN

# A decimal number with optional sign, fraction and exponent, or NaN/Infinity.
DECIMAL_PATTERN = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii]nf(inity)?)$"

# A whole number: optional sign and digits only ('2.0' is not one).
WHOLE_NUMBER_PATTERN = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wire_fields(value: Column | str) -> Column:
    """Split a record on '|' and keep every field, trailing empty ones too."""
    return F.split(_col(value), r"\|", -1)


def wire_field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split record, NULL when the record is shorter."""
    return F.get(_col(fields), F.lit(index))


def _trimmed(text: Column | str) -> Column:
    return F.btrim(_col(text), F.lit(" \t\n\r\f\v"))


def is_decimal_text(text: Column | str) -> Column:
    """True when the trimmed text reads as a decimal number (NaN allowed, empty not)."""
    return F.coalesce(_trimmed(text).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_text_as_float(text: Column | str) -> Column:
    """The trimmed text as a 32-bit float, NULL when it is not a decimal number."""
    t = _trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))


def is_whole_number_text(text: Column | str) -> Column:
    """True when the trimmed text is a whole number that fits a 32-bit int."""
    t = _trimmed(text)
    return F.coalesce(t.rlike(WHOLE_NUMBER_PATTERN) & t.try_cast("int").isNotNull(), F.lit(False))


def whole_number_text_as_int(text: Column | str) -> Column:
    """The trimmed text as an int, NULL unless it is a whole number."""
    t = _trimmed(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))


def event_time(text: Column | str) -> Column:
    """Parse ``dd-MMM-yy HH:mm:ss`` (any month case, years 20yy); NULL if unreadable."""
    return F.try_to_timestamp(_trimmed(text), F.lit(WIRE_TIME_PATTERN))


def format_event_time(ts: Column | str) -> Column:
    """Write a timestamp back in the wire layout with an upper-case month."""
    return F.upper(F.date_format(_col(ts), WIRE_TIME_PATTERN))
