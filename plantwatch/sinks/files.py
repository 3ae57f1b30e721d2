"""File exports read by other jobs: household path file and device JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.schemas import DEVICE_COLUMNS, HOUSEHOLD_PATH_FILE_SCHEMA


def export_household_paths(household_paths: DataFrame, path: str) -> None:
    """Write the seven-column headerless comma-separated household file; NULLs as empty fields."""
    cols = [F.col(f.name) for f in HOUSEHOLD_PATH_FILE_SCHEMA.fields]
    household_paths.select(*cols).write.mode("overwrite").option("header", False).csv(path)


def device_json_rows(topo: DataFrame) -> DataFrame:
    """Device rows as the lookup loader expects them: all text, '' for NULL, path joined by '|'."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in DEVICE_COLUMNS]
    path = F.coalesce(F.array_join("node_path", "|"), F.lit("")).alias("node_path")
    children = F.create_map().cast("map<string,string>").alias("children")
    return topo.select(*text, path, children)


def export_device_json(topo: DataFrame, path: str) -> None:
    """Write one JSON object per device (JSON lines)."""
    device_json_rows(topo).write.mode("overwrite").json(path)
