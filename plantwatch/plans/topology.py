"""Topology jobs: clean the device file, compute paths, describe the tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import topology as TP
from plantwatch.plans import inputs as I
from plantwatch.sources.tables import read_table

CLEAN = TP.CLEAN_DEVICE_COLUMNS


def unique_devices(spark: SparkSession, folder: str, keep: str = "last") -> DataFrame:
    """The device file cleaned, one row per id (last or first row wins)."""
    return I.clean_devices(spark, folder, keep).select(*CLEAN)


def device_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every device's ancestor path, nearest first, with cycles flagged."""
    return TP.device_paths(I.clean_devices(spark, folder)).select("id", "node_path", "depth", "in_cycle")


def household_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Clean devices that serve a household."""
    return TP.household_devices(I.clean_devices(spark, folder)).select(*CLEAN)


def household_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Households with their upstream chain as '<id>_<type>' tokens."""
    return TP.household_paths(I.topology(spark, folder))


def device_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean devices per type."""
    return TP.device_type_counts(I.clean_devices(spark, folder))


def topology_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids, missing parents and cycles in the device file."""
    return TP.topology_issues(read_table(spark, folder, "devices"), I.topology(spark, folder))


def subtree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Descendants, households below and deepest hop per device."""
    return TP.subtree_sizes(I.topology(spark, folder))
