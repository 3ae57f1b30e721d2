"""Tutorial jobs over the semicolon-separated customer file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import survey as SV
from plantwatch.sources.tables import read_table


def survey_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of age, job, marital status, education and balance."""
    return SV.survey_rows(read_table(spark, folder, "marketing_lines"))


def counts_below(spark: SparkSession, folder: str, bound: int = 30) -> DataFrame:
    """Rows per age below ``bound``, in age order."""
    return SV.counts_below(survey_rows(spark, folder), bound)


def counts_for_category(spark: SparkSession, folder: str, marital: str = "single") -> DataFrame:
    """Rows per age within one marital status, in age order."""
    return SV.counts_for_category(survey_rows(spark, folder), marital)
