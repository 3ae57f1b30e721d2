"""Outage jobs on hand-built networks with expected rows written out."""

from __future__ import annotations

from datetime import datetime, timedelta

from plantwatch.operators import outages as O
from plantwatch.operators import topology as TP
from plantwatch.plans import outages
from tests.conftest import data_dir
from tests.test_fixtures import small_network


def topo_of(devices):
    clean = TP.unique_devices(devices)
    return TP.topology(clean, TP.device_paths(clean))


def test_tap_cascades_of_small_network(spark):
    got = {tuple(r[:2]) + (tuple(r.taps), r.longest, r.households) for r in O.tap_cascades(topo_of(small_network(spark))).collect()}
    assert got == {("t1", 0, (), 1, 4), ("t3", 0, ("t2",), 2, 5), ("t2", 1, (), 1, 2)}


def test_outage_candidates_of_small_network(spark):
    now = datetime(2024, 5, 3, 12)
    day = timedelta(days=1)
    # (house, modem, receive time, flag), made up for the test; the second M6 reading is the later one of its window.
    rows = [
        ("H1", "M1", now - 1.5 * day, 0), ("H1", "M1", now, 0), ("H2", "M2", now - 1.2 * day, 1), ("H2", "M2", now - 0.5 * day, 1),
        ("H6", "M6", now - day, 0), ("H6", "M6", now - 0.6 * day, 0), ("H6", "M6", now - 0.1 * day, 1), ("H5", "M5", now, 1),
        ("H7", "M7", now - 2 * day, 1), ("H8", None, now - 1.9 * day, 0),
    ]
    readings = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "seq long, hse_id string, equip_addr string, recv_ts timestamp, mer_flag int")
    topo = topo_of(small_network(spark))
    for repeated in (readings, readings.union(readings)):
        got = {tuple(r) for r in O.outage_candidates(repeated, TP.household_devices(topo), topo, readings).collect()}
        # t3: 0 of 2 modems, then 2 of 2. a1 and n1: 1 of 4, then 3 of 4. t2 had no modem before; t1 stays at 1 of 2.
        assert got == {("t3", "tap", 2, 0, 2, 2, 1.0), ("a1", "amplifier", 4, 1, 4, 3, 0.5), ("n1", "optical_node", 4, 1, 4, 3, 0.5)}
    strict = O.outage_candidates(readings, TP.household_devices(topo), topo, readings, now=now, min_rise=0.6)
    assert [r.id for r in strict.collect()] == ["t3"]


def test_outage_jobs_on_odd_tables(spark):
    report = outages.tap_cascade_report(spark, data_dir("odd")).collect()
    assert report and sum(r.taps_above for r in report) == sum(len(r.taps) for r in report)
    assert all(r.rise >= 0.25 for r in outages.tap_outage_candidates(spark, data_dir("odd")).collect())
