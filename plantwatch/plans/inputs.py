"""Shared first steps of the jobs: read the input tables and derive the common
intermediate tables (clean devices, paths, readings, latest flags, health)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.operators import health as H
from plantwatch.operators import telemetry as TM
from plantwatch.operators import topology as TP
from plantwatch.sources.tables import read_table, table_path
from plantwatch.storage import cut_lineage


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered telemetry messages (seq, topic, recv_ts, value)."""
    return read_table(spark, folder, "wire_lines")


def readings(spark: SparkSession, folder: str, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid typed readings with both flags."""
    return TM.parse_readings(messages(spark, folder), distinct=distinct, keep=keep)


def clean_devices(spark: SparkSession, folder: str, keep: str = "last") -> DataFrame:
    """The device file cleaned, one row per id."""
    return TP.unique_devices(read_table(spark, folder, "devices"), keep)


_STORED_TOPOLOGY: dict[tuple, DataFrame] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    # Every data file counts: a folder's own time and size say nothing about the files inside it.
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getModificationTime(), f.getLen()))
    return tuple(sorted(found))


def topology(spark: SparkSession, folder: str) -> DataFrame:
    """Clean devices with node_path, depth, in_cycle and path tokens.

    The device-path table is built once per devices file and session and
    stored in the shared checkpoint folder; later jobs of the session read
    the stored table.  A changed devices file (new modification time or
    size) is built again.
    """
    path = table_path(folder, "devices")
    key = (spark.sparkContext.applicationId, path, _fingerprint(spark, path))
    if key not in _STORED_TOPOLOGY:
        clean = clean_devices(spark, folder)
        _STORED_TOPOLOGY[key] = cut_lineage(TP.topology(clean, TP.device_paths(clean)))
    return _STORED_TOPOLOGY[key]


def households(topo: DataFrame) -> DataFrame:
    """Household devices with their paths."""
    return TP.household_devices(topo)


def latest_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Last flag per modem; repeated messages need no removal here."""
    return TM.latest_flags(readings(spark, folder, distinct=False))


def device_health(spark: SparkSession, folder: str, topo: DataFrame | None = None) -> DataFrame:
    """Health rows at levels 0-2, weighted by modems."""
    topo = topo if topo is not None else topology(spark, folder)
    return H.device_health(latest_flags(spark, folder), households(topo))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down requests with the device id trimmed."""
    from plantwatch.functions.text import strip_space

    req = read_table(spark, folder, "drill_requests")
    return req.select("request_id", strip_space("device_id").alias("device_id"), "asked_ts")


_STORED_LOOKUP: dict[tuple, DataFrame] = {}


def stored_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The device lookup table (devices, paths, health flag and level) as stored for drill-downs.

    Built once per session and state of the devices and telemetry files, and
    kept in the shared checkpoint folder, the way the streaming job keeps its
    lookup table: drill-down jobs read it instead of recomputing the roll-up.
    """
    from plantwatch.operators.drilldown import device_lookup

    paths = [table_path(folder, "devices"), table_path(folder, "wire_lines")]
    key = (spark.sparkContext.applicationId, *paths, *[_fingerprint(spark, p) for p in paths])
    if key not in _STORED_LOOKUP:
        topo = topology(spark, folder)
        status = H.device_status(device_health(spark, folder, topo))
        _STORED_LOOKUP[key] = cut_lineage(device_lookup(topo, status))
    return _STORED_LOOKUP[key]


# Hash buckets of the stored ancestry table; a drill-down reads only the buckets of its requested ids.
ANCESTRY_BUCKETS = 64

_STORED_ANCESTRY: dict[tuple, DataFrame] = {}


def ancestor_bucket(col) -> "F.Column":
    """Bucket of an ancestor id in the stored ancestry table."""
    return F.pmod(F.xxhash64(col), F.lit(ANCESTRY_BUCKETS)).cast("int")


def stored_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """(id, ancestor, hop, attributes of id, _bucket) for every device below every ancestor.

    Written once per session and input state, partitioned by a hash bucket
    of the ancestor: joining requests on (bucket, ancestor) lets dynamic
    partition pruning skip every bucket no request falls in.
    """
    from plantwatch.operators.topology import ancestry

    paths = [table_path(folder, "devices"), table_path(folder, "wire_lines")]
    key = (spark.sparkContext.applicationId, *paths, *[_fingerprint(spark, p) for p in paths])
    if key not in _STORED_ANCESTRY:
        from plantwatch.storage import new_run_dir

        lookup = stored_lookup(spark, folder)
        rows = ancestry(lookup, ["device_type", "upstream_device_id", "house_id", "mer_flag"])
        out = new_run_dir(spark, "ancestry")
        rows.withColumn("_bucket", ancestor_bucket(F.col("ancestor"))).write.partitionBy("_bucket").parquet(out)
        _STORED_ANCESTRY[key] = spark.read.parquet(out)
    return _STORED_ANCESTRY[key]
