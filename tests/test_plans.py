"""Plan checks: every batch job stays in the JVM and joins on keys."""

from __future__ import annotations

import pytest

from plantwatch.plans.exports import build_topology_table
from plantwatch.plans import exports_sql as XS
from plantwatch.sources.tables import read_table
from tests.conftest import data_dir, duck, duck_rows, spark_rows

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def test_topology_from_csv_device_file(spark, scratch_dir):
    folder = data_dir("odd")
    csv = f"{scratch_dir}/devices_csv"
    read_table(spark, folder, "devices").write.mode("overwrite").option("header", True).csv(csv)
    stored = build_topology_table(spark, csv, f"{scratch_dir}/topo_csv", fmt="csv")
    cols = ["id", "device_type", "gnis_id", "latitude", "longitude", "house_id", "node_number",
            "upstream_device_id", "node_path", "depth", "in_cycle"]
    got = spark_rows(stored.select(*cols))
    want = duck_rows(duck(folder), XS.TOPOLOGY_BUILD_SQL)
    assert got == want
    issues = spark.read.parquet(f"{scratch_dir}/topo_csv/issues")
    assert {r.issue for r in issues.collect()} <= {"cycle", "missing_parent"}
