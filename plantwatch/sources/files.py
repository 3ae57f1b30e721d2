"""Readers for the files the jobs exchange: device file, household file, device JSON, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch import schemas as S
from plantwatch.functions.text import blank_to_null


def read_device_file(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read the device file with its declared schema.

    ``csv``: a header line, every field read as text and cast afterwards, so
    a malformed number becomes NULL instead of failing the read.  Other
    formats (e.g. ``parquet``) are read as they are and cast to the schema.
    """
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in S.DEVICE_FILE_SCHEMA.fields])
        raw = spark.read.schema(text_schema).option("header", True).csv(path)
        casts = []
        for f in S.DEVICE_FILE_SCHEMA.fields:
            c = F.col(f.name)
            casts.append(c.try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType() else c.alias(f.name))
        return raw.select(*casts)
    raw = spark.read.format(fmt).load(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.DEVICE_FILE_SCHEMA.fields])


def read_household_path_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless household file; text NULLs come back as ''."""
    raw = spark.read.schema(S.HOUSEHOLD_PATH_FILE_SCHEMA).option("header", False).csv(path)
    cols = []
    for f in S.HOUSEHOLD_PATH_FILE_SCHEMA.fields:
        c = F.col(f.name)
        cols.append(F.coalesce(c, F.lit("")).alias(f.name) if f.dataType == T.StringType() else c)
    return raw.select(*cols)


def household_dimension(households: DataFrame) -> DataFrame:
    """(id, house_id, ancestors): the path split on '|', each token cut before its first '_'."""
    tokens = F.when(F.col("path") == "", F.array().cast("array<string>")).otherwise(F.split("path", r"\|", -1))
    return households.select(
        "id", "house_id", F.transform(tokens, lambda t: F.substring_index(t, "_", 1)).alias("ancestors")
    )


def read_device_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the device JSON export with its declared schema into lookup rows.

    Text '' becomes NULL, coordinates become numbers and the path is split on
    '|' ('' gives an empty array).
    """
    raw = spark.read.schema(S.DEVICE_JSON_SCHEMA).json(path)
    text = [blank_to_null(F.col(c)).alias(c) for c in S.DEVICE_COLUMNS if c not in ("latitude", "longitude")]
    coords = [blank_to_null(F.col(c)).try_cast("double").alias(c) for c in ("latitude", "longitude")]
    path_col = F.when(F.coalesce(F.col("node_path"), F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split("node_path", r"\|", -1)
    )
    return raw.select(*text, *coords, path_col.alias("node_path")).select(*S.DEVICE_COLUMNS, "node_path")


def read_history_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a telemetry history text file: ``seq|<wire record>`` per line after a header.

    Header lines (a leading field that is not a whole number) are skipped;
    returns (seq, value) for the wire parser.
    """
    lines = spark.read.text(path)
    lead = F.substring_index("value", "|", 1)
    rest = F.expr("substring(value, length(substring_index(value, '|', 1)) + 2)")
    return lines.filter(lead.rlike(r"^\d+$")).select(lead.cast("long").alias("seq"), rest.alias("value"))


def read_survey_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-separated tutorial file(s) as (line_no, line) text lines.

    Lines are numbered from 1 in read order with ``zipWithIndex``, which
    counts each partition first and then numbers them in parallel, so no
    single task sees all lines.
    """
    lines = spark.read.text(path)
    numbered = lines.rdd.zipWithIndex().map(lambda pair: (pair[1] + 1, pair[0][0]))
    return spark.createDataFrame(numbered, "line_no long, line string")
