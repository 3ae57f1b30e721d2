"""Drill-down jobs: answer dashboard requests against the device lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.operators import drilldown as D
from plantwatch.plans import inputs as I
from plantwatch.schemas import LOOKUP_COLUMNS


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored device lookup table: devices, paths, health flag and level."""
    return I.stored_lookup(spark, folder)


def ancestry(spark: SparkSession, folder: str):
    """The stored ancestry table with its bucket function, for bucket-pruned downstream reads."""
    return (I.stored_ancestry(spark, folder), I.ancestor_bucket)


def device_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup table serving drill-downs."""
    return lookup(spark, folder).select(*LOOKUP_COLUMNS)


def upstream_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's device and all its ancestors."""
    return D.upstream_devices(I.requests(spark, folder), lookup(spark, folder))


def downstream_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Every device below each request, with its hop, read from the stored ancestry table."""
    return D.downstream_devices(I.requests(spark, folder), lookup(spark, folder), ancestry(spark, folder))


def upstream_route(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered map route from each requested device to its root."""
    return D.upstream_route(I.requests(spark, folder), lookup(spark, folder))


def downstream_routes(spark: SparkSession, folder: str, limit: int = 300) -> DataFrame:
    """Routes from up to ``limit`` descendants back to each requested device."""
    return D.downstream_routes(I.requests(spark, folder), lookup(spark, folder), limit, ancestry(spark, folder))


def route_segments(spark: SparkSession, folder: str, limit: int = 300) -> DataFrame:
    """Distinct segments of the downstream routes."""
    return D.route_segments(I.requests(spark, folder), lookup(spark, folder), limit, ancestry(spark, folder))


def map_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Coloured markers for every device up- or downstream of each request."""
    return D.map_markers(I.requests(spark, folder), lookup(spark, folder), ancestry(spark, folder))


def traversal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and counts per request, direction and hop."""
    return D.traversal_summary(I.requests(spark, folder), lookup(spark, folder), ancestry(spark, folder))


def device_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup row of each requested device."""
    return D.device_by_id(I.requests(spark, folder), lookup(spark, folder).select(*LOOKUP_COLUMNS))


def devices_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Display columns for the set of requested ids."""
    return D.devices_by_ids(I.requests(spark, folder), lookup(spark, folder))


def flagged_devices(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` red devices by id."""
    return D.flagged_devices(lookup(spark, folder), n)


def drill_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered in one batch."""
    return D.drill_request_summary(I.requests(spark, folder), lookup(spark, folder), ancestry(spark, folder))


def children_of(spark: SparkSession, folder: str) -> DataFrame:
    """Direct children of each requested device."""
    return D.children_of(I.requests(spark, folder), I.clean_devices(spark, folder))


def lookup_as_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup table as text columns for display tools."""
    return D.as_strings(device_lookup(spark, folder))


def red_devices_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Devices, reporting and red devices per type."""
    return D.red_devices_by_type(lookup(spark, folder))
