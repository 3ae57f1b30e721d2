"""Jobs that write tables and files for other jobs, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch import schemas as S
from plantwatch.operators import health as H
from plantwatch.operators import telemetry as TM
from plantwatch.operators import topology as TP
from plantwatch.operators.drilldown import device_lookup as build_lookup
from plantwatch.plans import inputs as I
from plantwatch.sinks.files import export_device_json, export_household_paths
from plantwatch.sinks.keyed import KeyedTable, latest_by_key, merge_columns, replace_rows
from plantwatch.sinks.publish import keyed_records, publish_to_folder
from plantwatch.sources.files import (
    household_dimension,
    read_device_file,
    read_device_json,
    read_household_path_file,
)
from plantwatch.sources.tables import table_path
from plantwatch.storage import new_run_dir

TOPOLOGY_COLUMNS = S.DEVICE_COLUMNS + ["node_path", "depth", "in_cycle"]


def build_topology_table(spark: SparkSession, device_file: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Device file -> stored device-path table, plus a report of cycles and missing parents.

    Writes ``out_dir/topology`` (one row per clean device with its path) and
    ``out_dir/issues``; returns the stored table.  Rerunning on the same
    input rewrites the same table.
    """
    devices = read_device_file(spark, device_file, fmt)
    clean = TP.unique_devices(devices)
    topo = TP.topology(clean, TP.device_paths(clean))
    topo.write.mode("overwrite").parquet(f"{out_dir}/topology")
    stored = spark.read.parquet(f"{out_dir}/topology")
    issues = TP.topology_issues(devices, stored).filter(F.col("issue").isin("cycle", "missing_parent"))
    issues.write.mode("overwrite").parquet(f"{out_dir}/issues")
    return stored


def topology_build(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job from the raw device file to the stored device-path table."""
    run_dir = new_run_dir(spark, "topology")
    return build_topology_table(spark, table_path(folder, "devices"), run_dir).select(*TOPOLOGY_COLUMNS)


def device_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup table keyed by id and return it as stored."""
    topo = I.topology(spark, folder)
    status = H.device_status(I.device_health(spark, folder, topo))
    table = KeyedTable(spark, f"{new_run_dir(spark, 'lookup')}/lookup", S.LOOKUP_SCHEMA, ["id"])
    table.write(build_lookup(topo, status), 0)
    return table.read()


def household_path_file(spark: SparkSession, folder: str) -> DataFrame:
    """Export household paths as the headerless file and read it back."""
    path = f"{new_run_dir(spark, 'household-file')}/households"
    export_household_paths(TP.household_paths(I.topology(spark, folder)), path)
    return read_household_path_file(spark, path)


def household_paths_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported household file into (id, house_id, ancestors)."""
    path = f"{new_run_dir(spark, 'household-file')}/households"
    export_household_paths(TP.household_paths(I.topology(spark, folder)), path)
    return household_dimension(read_household_path_file(spark, path))


def device_path_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export one JSON object per device and read the folder back as text columns."""
    path = f"{new_run_dir(spark, 'device-json')}/devices"
    export_device_json(I.topology(spark, folder), path)
    return spark.read.schema(S.DEVICE_JSON_SCHEMA).json(path)


def bulk_load_lookup(spark: SparkSession, json_dir: str, table: KeyedTable, version: int) -> None:
    """Upsert the device JSON export into the lookup table by id, keeping its health columns."""
    loaded = read_device_json(spark, json_dir)
    device_cols = S.DEVICE_COLUMNS[1:] + ["node_path"]
    table.write(merge_columns(table.read(before=version), loaded, "id", device_cols), version)


def lookup_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the device JSON export into an empty lookup table; returns the table."""
    run_dir = new_run_dir(spark, "bulk-load")
    export_device_json(I.topology(spark, folder), f"{run_dir}/devices")
    table = KeyedTable(spark, f"{run_dir}/lookup", S.LOOKUP_SCHEMA, ["id"])
    bulk_load_lookup(spark, f"{run_dir}/devices", table, 1)
    return table.read()


def publish_status(table: KeyedTable, status: DataFrame, version: int) -> None:
    """Set mer_flag and topology_level from device status; other columns untouched."""
    updates = status.select("id", F.col("flag").alias("mer_flag"), F.col("level").alias("topology_level"))
    table.write(merge_columns(table.read(before=version), updates, "id", ["mer_flag", "topology_level"]), version)


def status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the lookup table, then publish device status into it."""
    run_dir = new_run_dir(spark, "status-upsert")
    topo = I.topology(spark, folder)
    export_device_json(topo, f"{run_dir}/devices")
    table = KeyedTable(spark, f"{run_dir}/lookup", S.LOOKUP_SCHEMA, ["id"])
    bulk_load_lookup(spark, f"{run_dir}/devices", table, 1)
    publish_status(table, H.device_status(I.device_health(spark, folder, topo)), 2)
    return table.read()


def level_status_rows(status: DataFrame, topo: DataFrame) -> DataFrame:
    """(device_of_interest, mer_flag, next_device_of_interest, topology_level) per status row."""
    nxt = topo.select(F.col("id").alias("device_of_interest"), F.get("node_path", 0).alias("next_device_of_interest"))
    return (
        status.select(
            F.col("id").alias("device_of_interest"),
            F.col("flag").alias("mer_flag"),
            F.col("level").alias("topology_level"),
        )
        .join(nxt, "device_of_interest", "left")
        .select("device_of_interest", "mer_flag", "next_device_of_interest", "topology_level")
    )


def level_status_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the level-status table if absent, then upsert every status row."""
    topo = I.topology(spark, folder)
    status = H.device_status(I.device_health(spark, folder, topo))
    table = KeyedTable(spark, f"{new_run_dir(spark, 'level-status')}/level_status", S.LEVEL_STATUS_SCHEMA, ["device_of_interest"])
    table.create_if_absent()
    table.write(replace_rows(table.read(before=1), level_status_rows(status, topo), ["device_of_interest"]), 1)
    return table.read()


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all valid readings into the keyed readings table; returns the table."""
    table = KeyedTable(spark, f"{new_run_dir(spark, 'readings')}/readings", S.READING_SCHEMA, ["hse_id", "equip_addr"])
    table.create_if_absent()
    changes = TM.parse_readings(I.messages(spark, folder), distinct=False)
    merged = latest_by_key(table.read(before=1).unionByName(changes.select(*S.READING_COLUMNS)), ["hse_id", "equip_addr"], "seq")
    table.write(merged, 1)
    return table.read()


def telemetry_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest readings as (key, value) wire records to a folder and read them back."""
    latest = TM.latest_readings(I.readings(spark, folder, distinct=False))
    path = f"{new_run_dir(spark, 'republish')}/records"
    publish_to_folder(keyed_records(latest), path)
    return spark.read.schema("key string, value string").json(path)


SERVING_STORE_SQL = """
SELECT l.id, l.device_type, l.latitude, l.longitude, l.house_id, l.mer_flag, l.topology_level,
       size(l.node_path) AS depth
FROM device_lookup l
WHERE l.mer_flag = 1
"""


def serving_store_query(spark: SparkSession, folder: str, sql: str = SERVING_STORE_SQL) -> DataFrame:
    """Run SQL against the keyed serving store (the stored lookup table as view ``device_lookup``)."""
    stored = device_lookup(spark, folder)
    stored.createOrReplaceTempView("device_lookup")
    return spark.sql(sql)
