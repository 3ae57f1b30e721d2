"""Text normalisation used when reading files whose empty fields mean 'none'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Map the empty string to NULL and keep every other value as it is."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def clean_text(c: Column | str) -> Column:
    """Trim white space and treat what is left empty as NULL; case is kept."""
    return blank_to_null(strip_space(c))


def exact_or_null(c: Column | str) -> Column:
    """Keep an id exactly as given (case and spaces), but an empty field is NULL."""
    return blank_to_null(c)
