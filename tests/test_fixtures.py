"""Hand-built networks and readings: rule boundaries, cascades, ties and broken trees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantwatch.operators import health as H
from plantwatch.operators import telemetry as TM
from plantwatch.operators import topology as TP
from plantwatch.operators import drilldown as D

DEVICE_DDL = (
    "row_no long, id string, device_type string, gnis_id string, latitude double, longitude double, "
    "house_id string, node_number string, upstream_device_id string"
)


def record(equip="M1", house="H1", snr="34.2", icfr="2.5", ripples="0", tap9="-17.5", tap10="-25.5", node="PM1"):
    """A 25-field wire record with the given measurements (all ids made up for the test)."""
    f = [""] * 25
    f[0], f[2], f[6], f[8], f[9] = equip, "A1", house, node, snr
    f[12], f[13] = "07-FEB-26 18:45:09", "S1"
    f[19], f[20], f[21], f[22], f[23] = icfr, ripples, "6.4", tap9, tap10
    return "|".join(f)


def messages(spark, values):
    rows = [(i + 1, "t", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, topic string, value string")


def small_network(spark):
    """The tree n1 > a1 > (t1: d1-d4), (t3: d6-d8 and t2: d5, d9); dN is the address of house HN."""
    parents = {
        "n1": None, "a1": "n1", "t1": "a1", "t3": "a1", "t2": "t3",
        "d1": "t1", "d2": "t1", "d3": "t1", "d4": "t1", "d6": "t3", "d7": "t3", "d8": "t3", "d5": "t2", "d9": "t2",
    }
    types = {"n": "optical_node", "a": "amplifier", "t": "tap", "d": "address"}
    rows = []
    for i, (dev, parent) in enumerate(parents.items()):
        house = f"H{dev[1:]}" if dev.startswith("d") else None
        rows.append((i + 1, dev, types[dev[0]], f"g{dev}", 30.0 + i / 1024, -97.0 - i / 1024, house, "ON1", parent))
    return spark.createDataFrame(rows, DEVICE_DDL)


# Signal-to-noise of the nine houses (each with one modem).
SNR = {"H1": "36.9", "H2": "37.5", "H3": "55.1", "H4": "11.1", "H5": "11.1", "H6": "11.1", "H7": "11.1", "H8": "35.4", "H9": "38.6"}


def health_of(spark, devices, values):
    clean = TP.unique_devices(devices)
    topo = TP.topology(clean, TP.device_paths(clean))
    readings = TM.parse_readings(messages(spark, values))
    return {(r.id, r.level): (r.total, r.red, r.flag) for r in H.device_health(TM.latest_flags(readings), TP.household_devices(topo)).collect()}, topo


def test_small_network_by_modems(spark):
    values = [record(equip=f"M{h}", house=h, snr=s) for h, s in SNR.items()]
    got, _ = health_of(spark, small_network(spark), values)
    assert got[("t1", 1)] == (4, 1, 0)
    assert got[("t2", 1)] == (2, 1, 1)
    assert got[("t3", 1)] == (3, 2, 1)
    assert got[("t3", 2)] == (2, 1, 1)
    assert got[("a1", 2)] == (7, 3, 0)
    red = sorted(k[0] for k, v in got.items() if v[2] == 1)
    assert sorted(set(red)) == ["d4", "d5", "d6", "d7", "t2", "t3"]
    assert not any(k[0] == "n1" for k in got)


def test_small_network_second_batch(spark):
    values = [record(equip=f"M{h}", house=h, snr=s) for h, s in SNR.items()]
    values.append(record(equip="MH1", house="H1", snr="20"))
    got, _ = health_of(spark, small_network(spark), values)
    assert got[("t1", 1)] == (4, 2, 1)
    assert got[("a1", 2)] == (7, 4, 1)


def test_small_network_by_children(spark):
    clean = TP.unique_devices(small_network(spark))
    topo = TP.topology(clean, TP.device_paths(clean))
    values = [record(equip=f"M{h}", house=h, snr=s) for h, s in SNR.items()]
    flags = TM.latest_flags(TM.parse_readings(messages(spark, values)))
    got = {(r.id, r.level): (r.total, r.red, r.flag) for r in H.health_by_children(flags, TP.household_devices(topo)).collect()}
    assert got[("t3", 2)] == (1, 1, 1)
    assert got[("a1", 2)] == (2, 1, 1)
    assert got[("t1", 1)] == (4, 1, 0)


def test_status_pools_levels(spark):
    health = spark.createDataFrame(
        [("t3", 1, 3, 2, 1), ("t3", 2, 2, 1, 1)], "id string, level int, total long, red long, flag int"
    )
    (row,) = H.device_status(health).collect()
    assert (row.total, row.red, row.flag, row.level) == (5, 3, 1, 2)


def test_paths_and_routes(spark):
    clean = TP.unique_devices(small_network(spark))
    paths = {r.id: r.node_path for r in TP.device_paths(clean).collect()}
    assert paths["d5"] == ["t2", "t3", "a1", "n1"]
    assert paths["n1"] == []
    topo = TP.topology(clean, TP.device_paths(clean))
    hp = {r.id: r.path for r in TP.household_paths(topo).collect()}
    assert hp["d5"] == "t2_tap|t3_tap|a1_amplifier|n1_optical_node"
    status = spark.createDataFrame([], "id string, level int, total long, red long, flag int")
    lookup = D.device_lookup(topo, status)
    req = spark.createDataFrame([(1, "t1"), (2, "t3"), (3, "zz"), (4, "d9")], "request_id long, device_id string")
    up = sorted((r.hop, r.id) for r in D.upstream_devices(req, lookup).filter("request_id = 1").collect())
    assert up == [(0, "t1"), (1, "a1"), (2, "n1")]
    down = sorted((r.hop, r.id) for r in D.downstream_devices(req, lookup).filter("request_id = 2").collect())
    assert down == [(1, "d6"), (1, "d7"), (1, "d8"), (1, "t2"), (2, "d5"), (2, "d9")]
    assert D.downstream_devices(req, lookup).filter("request_id in (3, 4)").count() == 0
    assert D.upstream_devices(req, lookup).filter("request_id = 3").count() == 0


@pytest.mark.parametrize(
    "snr,flag", [("31.9", 1), ("32", 0), ("31.9999999", 0), ("NaN", 0), ("-5", 1)]
)
def test_signal_rule_boundaries(spark, snr, flag):
    (row,) = TM.parse_readings(messages(spark, [record(snr=snr)])).collect()
    assert row.mer_flag == flag


@pytest.mark.parametrize(
    "icfr,ripples,tap9,tap10,flag",
    [
        ("4", "2", "-10", "-15", 1),
        ("3.99", "2", "-10", "-15", 0),
        ("4", "3", "-10", "-15", 0),
        ("4", "2", "-10.01", "-15", 0),
        ("4", "2", "-10", "-15.01", 0),
        ("NaN", "2", "-10", "-15", 0),
        ("4", "2", "NaN", "-15", 0),
    ],
)
def test_wiring_rule_boundaries(spark, icfr, ripples, tap9, tap10, flag):
    (row,) = TM.parse_readings(messages(spark, [record(icfr=icfr, ripples=ripples, tap9=tap9, tap10=tap10)])).collect()
    assert row.inhome_wiring_flag == flag


def test_rejects_and_blanks(spark):
    good = record()
    short = "|".join(good.split("|")[:23])
    values = [good, short, record(snr=""), record(ripples="2.0"), record(snr="1d"), "   ", ""]
    df = messages(spark, values)
    assert TM.parse_readings(df).count() == 1
    reasons = {r.seq: r.reason for r in TM.reading_rejects(df).collect()}
    assert reasons == {2: "too_few_fields", 3: "bad_number", 4: "bad_number", 5: "bad_number"}


def test_encode_parse_round_trip(spark):
    values = [record(snr="33.6", icfr="1.1081", tap9="-24.1419", tap10="NaN"), record(equip="", house="H 2 ", snr="0.1")]
    readings = TM.parse_readings(messages(spark, values))
    again = TM.parse_readings(TM.encode_records(readings))
    def rows(df):
        return sorted((tuple("NaN" if isinstance(x, float) and x != x else x for x in r)) for r in df.collect())
    assert rows(again) == rows(readings)
    assert all(len(r.value.split("|")) == 25 for r in TM.encode_records(readings).collect())


def chain(spark, n):
    rows = [(i + 1, f"c{i}", "tap", "g", None, None, None, None, f"c{i - 1}" if i else None) for i in range(n)]
    return spark.createDataFrame(rows, DEVICE_DDL)


def test_deep_chain(spark):
    paths = {r.id: r for r in TP.device_paths(TP.unique_devices(chain(spark, 30))).collect()}
    assert paths["c29"].node_path == [f"c{i}" for i in range(28, -1, -1)]
    assert paths["c29"].depth == 29
    assert paths["c0"].node_path == [] and paths["c0"].depth == 0


def test_cycles_and_missing_parents(spark):
    rows = [
        (1, "r", "tap", "g", None, None, None, None, None),
        (2, "x", "tap", "g", None, None, None, None, "x"),
        (3, "y", "tap", "g", None, None, None, None, "z"),
        (4, "z", "tap", "g", None, None, None, None, "y"),
        (5, "below", "address", "g", None, None, "H1", None, "z"),
        (6, "orphan", "tap", "g", None, None, None, None, "ghost"),
        (7, "kid", "address", "g", None, None, "H2", None, "orphan"),
        (8, " r ", "tap", "g", None, None, None, None, ""),
    ]
    devices = spark.createDataFrame(rows, DEVICE_DDL)
    clean = TP.unique_devices(devices)
    paths = {r.id: r for r in TP.device_paths(clean).collect()}
    for dev in ("x", "y", "z", "below"):
        assert paths[dev].in_cycle and paths[dev].node_path is None and paths[dev].depth is None
    assert paths["orphan"].node_path == [] and not paths["orphan"].in_cycle
    assert paths["kid"].node_path == ["orphan"]
    topo = TP.topology(clean, TP.device_paths(clean))
    issues = {(r.id, r.issue) for r in TP.topology_issues(devices, topo).collect()}
    assert ("orphan", "missing_parent") in issues
    assert ("r", "repeated_id") in issues
    assert {("x", "cycle"), ("y", "cycle"), ("z", "cycle"), ("below", "cycle")} <= issues
    hp = {r.id: r.path for r in TP.household_paths(topo).collect()}
    assert hp["below"] is None and hp["kid"] == "orphan_tap"


def test_keep_first_or_last(spark):
    rows = [(1, "a", "tap", "g1", None, None, None, None, None), (2, "a ", "amplifier", "g2", None, None, None, None, None)]
    devices = spark.createDataFrame(rows, DEVICE_DDL)
    assert TP.unique_devices(devices, "last").collect()[0].device_type == "amplifier"
    assert TP.unique_devices(devices, "first").collect()[0].device_type == "tap"


@pytest.mark.parametrize(
    "sequence,expected",
    [
        ([("m1", "1"), ("m1", "1")], (1, 1, 1)),
        ([("m1", "1"), ("m1", "0")], (1, 0, 0)),
        ([("m1", "1"), ("m2", "0")], (2, 1, 1)),
        ([("m1", "0"), ("m2", "1")], (2, 0, 0)),
        ([("m1", "0"), ("m2", "1"), ("m2", "0")], (2, -1, 0)),
    ],
)
def test_incremental_vote(spark, sequence, expected):
    snr = {"1": "10", "0": "40"}
    readings = TM.parse_readings(messages(spark, [record(equip=m, house="H1", snr=snr[f]) for m, f in sequence]))
    (row,) = H.incremental_vote(readings).collect()
    assert (row.total, row.red, row.flag) == expected


def test_health_updates_follow_readings(spark):
    snr = {"1": "10", "0": "40"}
    seq = [("m1", "0"), ("m2", "1"), ("m2", "0"), ("m1", "1")]
    readings = TM.parse_readings(messages(spark, [record(equip=m, house="H1", snr=snr[f]) for m, f in seq]))
    got = [(r.total, r.red, r.flag) for r in H.health_updates(readings).orderBy("seq").collect()]
    assert got == [(1, 0, 0), (2, 1, 1), (2, 0, 0), (2, 1, 1)]


def test_health_updates_hot_house_spread(spark):
    # One made-up house sends most readings; the running counts must still be exact.
    snr = ["10", "40"]
    values = [record(equip=f"m{i % 7}", house="HOT", snr=snr[(i // 3) % 2]) for i in range(400)]
    values += [record(equip="q", house=f"H{i}", snr="10") for i in range(20)]
    readings = TM.parse_readings(messages(spark, values))
    got = {r.seq: (r.total, r.red) for r in H.health_updates(readings).collect()}
    last = {}
    for i, v in enumerate(values):
        f = v.split("|")
        last.setdefault(f[6], {})[f[0]] = 1 if float(f[9]) < 32 else 0
        assert got[i + 1] == (len(last[f[6]]), sum(last[f[6]].values()))


def test_plans_have_no_python_udf_or_cartesian(spark):
    clean = TP.unique_devices(small_network(spark))
    topo = TP.topology(clean, TP.device_paths(clean))
    values = [record(equip=f"M{h}", house=h, snr=s) for h, s in SNR.items()]
    health = H.device_health(TM.latest_flags(TM.parse_readings(messages(spark, values))), TP.household_devices(topo))
    plan = health._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
