"""Exports, upserts and publishing: round trips and comparison with reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantwatch import schemas as S
from plantwatch.operators import telemetry as TM
from plantwatch.plans import drilldown_sql as DS
from plantwatch.plans import exports, inputs
from plantwatch.sinks.keyed import KeyedTable
from tests.conftest import data_dir, duck, norm, spark_rows


def test_device_json_round_trip(spark):
    path = data_dir("odd")
    back = {r.id: r for r in exports.device_path_json(spark, path).collect()}
    topo = {r.id: r for r in inputs.topology(spark, path).collect()}
    assert set(back) == set(topo)
    for dev, row in topo.items():
        got = back[dev]
        assert got.children == {}
        assert got.node_path == ("|".join(row.node_path) if row.node_path else "")
        for c in ("latitude", "longitude"):
            want = getattr(row, c)
            assert (float(getattr(got, c)) if getattr(got, c) != "" else None) == want
        for c in ("device_type", "gnis_id", "house_id", "node_number", "upstream_device_id"):
            assert getattr(got, c) == (getattr(row, c) or "")


def test_bulk_load_twice_keeps_health(spark, scratch_dir):
    path = data_dir("sf0.001")
    topo = inputs.topology(spark, path)
    from plantwatch.sinks.files import export_device_json

    export_device_json(topo, f"{scratch_dir}/bulk/devices")
    table = KeyedTable(spark, f"{scratch_dir}/bulk/lookup", S.LOOKUP_SCHEMA, ["id"])
    exports.bulk_load_lookup(spark, f"{scratch_dir}/bulk/devices", table, 1)
    status = spark.createDataFrame([(topo.first().id, 2, 3, 2, 1)], "id string, level int, total long, red long, flag int")
    exports.publish_status(table, status, 2)
    once = spark_rows(table.read())
    exports.bulk_load_lookup(spark, f"{scratch_dir}/bulk/devices", table, 3)
    exports.bulk_load_lookup(spark, f"{scratch_dir}/bulk/devices", table, 4)
    assert spark_rows(table.read()) == once
    exports.publish_status(table, status, 5)
    assert spark_rows(table.read()) == once


def test_republished_records_parse_back(spark):
    path = data_dir("odd")
    out = exports.telemetry_republish(spark, path)
    latest = TM.latest_readings(inputs.readings(spark, path, distinct=False))
    parsed = TM.parse_readings(
        out.withColumn("seq", F.monotonically_increasing_id()), distinct=False
    ).drop("seq")
    keys = {r.key for r in out.collect()}
    assert keys == {r.hse_id for r in latest.collect()}
    assert spark_rows(parsed) == spark_rows(latest.drop("seq"))


def test_serving_store_query_reads_the_store(spark):
    path = data_dir("sf0.001")
    got = exports.serving_store_query(spark, path)
    assert set(got.columns) >= {"id", "mer_flag"}
    assert all(r.mer_flag == 1 for r in got.collect())
    want = [norm(r) for r in duck(path).execute(DS.DEVICE_LOOKUP_SQL.replace(
        "SELECT id, device_type", "SELECT count(*) FILTER (WHERE mer_flag = 1), min(id) FROM (SELECT id, device_type") + ")").fetchall()]
    assert got.count() == want[0][0]


def test_survey_file_reader(spark, scratch_dir):
    from plantwatch.operators.survey import survey_rows
    from plantwatch.sources.files import read_survey_file
    from plantwatch.sources.tables import read_table

    folder = data_dir("odd")
    table = read_table(spark, folder, "marketing_lines").orderBy("line_no")
    path = f"{scratch_dir}/survey_txt"
    table.select("line").coalesce(1).write.mode("overwrite").text(path)
    lines = read_survey_file(spark, path)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == [r.line for r in table.collect()]
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, len(got) + 1))
    want = survey_rows(table).drop("line_no")
    assert spark_rows(survey_rows(lines).drop("line_no")) == spark_rows(want)
