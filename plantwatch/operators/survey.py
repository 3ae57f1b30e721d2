"""The notebook tutorial: a semicolon-separated customer file and counts by age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.wire import whole_number_text_as_int

HEADER_FIRST_FIELD = "age"
MIN_FIELDS = 6


def survey_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed rows (line_no, age, job, marital, education, balance) from text lines.

    Fields are split on ';' and stripped of double quotes; header lines and
    lines with fewer than six fields are dropped; age and balance that are not
    whole numbers become NULL.
    """
    fields = F.transform(F.split(F.col(line_col), ";", -1), lambda f: F.regexp_replace(f, '"', ""))
    parsed = lines.select("line_no", fields.alias("_f"))
    kept = parsed.filter((F.size("_f") >= MIN_FIELDS) & (F.get("_f", 0) != F.lit(HEADER_FIRST_FIELD)))
    return kept.select(
        F.col("line_no").cast("long").alias("line_no"),
        whole_number_text_as_int(F.get("_f", 0)).alias("age"),
        F.get("_f", 1).alias("job"),
        F.get("_f", 2).alias("marital"),
        F.get("_f", 3).alias("education"),
        whole_number_text_as_int(F.get("_f", 5)).alias("balance"),
    )


def counts_below(rows: DataFrame, bound: int = 30, column: str = "age") -> DataFrame:
    """Rows per value of ``column`` below ``bound``, in value order: (age, value)."""
    return (
        rows.filter(F.col(column).isNotNull() & (F.col(column) < F.lit(bound)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("value"))
        .orderBy(column)
    )


def counts_for_category(rows: DataFrame, value: str = "single", category: str = "marital", column: str = "age") -> DataFrame:
    """Rows per value of ``column`` within one category value (exact match): (age, value)."""
    return (
        rows.filter((F.col(category) == F.lit(value)) & F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("value"))
        .orderBy(column)
    )
