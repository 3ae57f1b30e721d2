"""Outage logs, the archive, signal trends, tickets and re-surveys: against SQL, plain Python and their own laws."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plantwatch.operators import health as H
from plantwatch.operators import history as HI
from plantwatch.operators import repairs as R
from plantwatch.operators import sequence
from plantwatch.plans import health, history
from plantwatch.plans import history_sql as S
from plantwatch.plans import inputs as I
from plantwatch.sinks.archive import RECORD_COLUMNS, ReadingsArchive, merged_records, once_each
from plantwatch.sources.tables import read_table
from plantwatch.storage import cut_lineage
from plantwatch.streaming.payloads import payload_readings
from tests.conftest import data_dir, duck, duck_rows, norm, spark_rows

CASES = {
    "device_red_periods": (history.device_red_periods, S.DEVICE_RED_PERIODS_SQL),
    "fault_tickets": (history.fault_tickets, S.FAULT_TICKETS_SQL),
    "resurvey_report": (history.resurvey_report, S.RESURVEY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    got = spark_rows(job(spark, data_dir(folder)))
    assert got and got == duck_rows(duck(data_dir(folder)), sql)


def test_open_periods_are_what_is_red_now(spark):
    folder = data_dir("odd")
    still = history.device_red_periods(spark, folder).where("end_seq is null").select("id", "level")
    assert spark_rows(still) == spark_rows(health.device_health(spark, folder).where("flag = 1").select("id", "level"))


def test_red_periods_of_a_small_plant(spark):
    # Two houses under one tap, which hangs below an amplifier.
    homes = spark.createDataFrame([("h1", "A", ["tap", "amp"]), ("h2", "B", ["tap", "amp"]), ("h3", "C", None)], "id string, house_id string, node_path array<string>")
    start = datetime(2026, 2, 1)
    flags = [(1, "A", 1), (2, "B", 0), (3, "B", 0), (4, "A", 0), (5, "B", 1), (6, "C", 0), (7, "X", 1)]
    readings = spark.createDataFrame([(s, start + timedelta(minutes=s), h, "m", f) for s, h, f in flags], "seq long, recv_ts timestamp_ntz, hse_id string, equip_addr string, mer_flag int")
    got = {(r.id, r.level, r.start_seq, r.end_seq, r.peak_red) for r in HI.device_red_periods(readings, homes).collect()}
    upper = {(d, level, a, b, 1) for d, level in (("tap", 1), ("amp", 2)) for a, b in ((1, 4), (5, None))}
    assert got == {("h1", 0, 1, 4, 1), ("h2", 0, 5, None, 1)} | upper


@pytest.mark.parametrize("job", [history.device_red_periods])
def test_readings_are_put_in_order_before_any_join_by_house(spark, monkeypatch, job):
    # A join by house would give one task all readings of a house, and one house may send a large share of them.
    plans = []

    def stored(df, job="stage"):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(df, job)

    monkeypatch.setattr(sequence, "cut_lineage", stored)
    assert job(spark, data_dir("sf0.001")).count() > 0
    assert "Join" not in plans[0]


def test_updates_of_given_houses_only(spark):
    readings = spark.createDataFrame([(1, "A", "m", 1), (2, "B", "m", 1), (3, "A", "n", 0), (4, None, "m", 1)], "seq long, hse_id string, equip_addr string, mer_flag int")
    houses = spark.createDataFrame([("A",), ("A",), (None,)], "hse_id string")
    assert [tuple(r) for r in H.health_updates(readings, houses=houses).select("seq", "hse_id", "total", "red").orderBy("seq").collect()] == [(1, "A", 1, 1), (3, "A", 2, 1)]


def _record(row) -> tuple:
    return tuple(norm(row[c]) for c in RECORD_COLUMNS)


def test_archive_moves_readings_no_more_than_needed(spark, scratch_dir):
    messages = I.readings(spark, data_dir("sf0.001"), distinct=False, keep=("recv_ts",))
    merged = merged_records(once_each(messages).select(*RECORD_COLUMNS, F.col("recv_ts").alias("first_received"), F.lit(1).alias("deliveries")))
    stored = history.stored_archive(spark, data_dir("sf0.001")).read()
    shuffles = [d._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for d in (merged, stored)]
    assert shuffles == [1, 0] and stored.count() > 0


def test_archive_merges_both_feeds_in_any_order(spark, scratch_dir):
    folder = data_dir("odd")
    broker = I.readings(spark, folder, keep=("recv_ts",)).withColumnRenamed("recv_ts", "at")
    packets = payload_readings(read_table(spark, folder, "payloads"), ("landed_ts",)).withColumnRenamed("landed_ts", "at")
    expected: dict[tuple, list] = defaultdict(list)
    for feed in (broker, packets):
        for r in feed.collect():
            expected[_record(r)].append(r["at"].replace(tzinfo=None))
    want = {k: (min(v), len(v)) for k, v in expected.items()}
    got = history.readings_archive(spark, folder).collect()
    assert {_record(r): (r.first_received, r.deliveries) for r in got} == want and len(got) == len(want)
    # The same feeds in other parts and another order, one of them added twice.
    archive = ReadingsArchive(spark, f"{scratch_dir}/archive-order")
    for k, part in enumerate([packets, broker.where("seq % 3 = 0"), broker.where("seq % 3 != 0")]):
        archive.add(part, "at", k)
    archive.add(packets, "at", 0)
    assert {_record(r): (r.first_received, r.deliveries) for r in archive.read().collect()} == want


def test_archive_reads_only_the_days_asked_for(spark):
    archive = history.stored_archive(spark, data_dir("sf0.001"))
    day = archive.read().select(F.max(F.to_date("event_ts"))).first()[0]
    one = archive.read(str(day), str(day))
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString()
    assert one.count() == archive.read().where(F.to_date("event_ts") == day).count() > 0


def _slopes(records, homes) -> dict[str, tuple[int, float | None]]:
    modems = defaultdict(list)
    for r in records:
        if r.event_ts is not None and math.isfinite(r.equip_stats_snr_val):
            modems[r.hse_id, r.equip_addr].append(((r.event_ts - datetime(2026, 2, 1)).total_seconds() / 86400, r.equip_stats_snr_val))
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    below = defaultdict(list)
    for h in homes:
        below[h.house_id].append(h.node_path or [])
    for (house, _), points in modems.items():
        mx, my = (sum(p[k] for p in points) / len(points) for k in (0, 1))
        for path in below.get(house, []):
            for device in path:
                s = sums[device]
                s[0] += len(points)
                s[1] += sum((x - mx) ** 2 for x, _ in points)
                s[2] += sum((x - mx) * (y - my) for x, y in points)
    return {d: (n, xy / xx if xx > 0 else None) for d, (n, xx, xy) in sums.items()}


def test_signal_decline_equals_plain_regression(spark):
    folder = data_dir("odd")
    got = {r.id: (r.records, r.slope) for r in history.signal_decline(spark, folder).collect()}
    want = _slopes(history.readings_archive(spark, folder).collect(), I.households(I.topology(spark, folder)).collect())
    assert got.keys() == want.keys()
    assert all(got[d][0] == n and got[d][1] == pytest.approx(slope, rel=1e-6, abs=1e-9) for d, (n, slope) in want.items())


def test_a_constant_on_one_modem_leaves_slopes_alone(spark):
    folder = data_dir("sf0.001")
    topo = I.topology(spark, folder)
    records = I.readings(spark, folder)
    modem = records.where("equip_addr is not null").select(F.min("equip_addr")).first()[0]
    shifted = records.withColumn("equip_stats_snr_val", F.expr(f"equip_stats_snr_val + if(equip_addr <=> '{modem}', 64, 0)").cast("float"))
    a, b = ({r.id: r.slope for r in HI.signal_decline(x, I.households(topo), topo).collect()} for x in (records, shifted))
    assert a.keys() == b.keys() and all(b[d] == pytest.approx(a[d], rel=1e-4, abs=1e-6) for d in a)


def test_every_red_household_has_one_ticket(spark):
    folder = data_dir("odd")
    tickets = history.fault_tickets(spark, folder).select(F.sum("red_households")).first()[0]
    assert tickets == health.household_health(spark, folder).where("flag = 1").count()


def test_fault_begins_at_the_end_of_the_unbroken_red_run(spark):
    homes = [("h1", "A", ["t1", "a", "n"]), ("h2", "B", ["t2", "a", "n"]), ("h3", "C", None), ("h4", "D", []), ("h5", "E", ["a", "n"])]
    households = spark.createDataFrame(homes, "id string, house_id string, node_path array<string>")
    level0 = spark.createDataFrame([("h1", 1), ("h2", 1), ("h3", 1), ("h4", 1), ("h5", 0)], "id string, flag int")
    every = spark.createDataFrame([("t1", 1), ("a", 1), ("n", 0), ("t2", 0)], "id string, flag int")
    got = {r.household: r.origin for r in R.fault_origins(level0, every, households).collect()}
    assert got == {"h1": "a", "h2": "h2", "h3": "h3", "h4": "h4"}


def test_exact_copies_give_no_resurvey_row(spark):
    devices = I.clean_devices(spark, data_dir("sf0.001"))
    assert R.resurvey_report(devices, devices.withColumn("row_no", F.col("row_no") + 1), I.topology(spark, data_dir("sf0.001"))).count() == 0


def test_lookup_as_text_keeps_every_value(spark):
    from plantwatch.operators.drilldown import as_strings

    row = (0.0001, 12345678.5, None, ["a", "b"], [], 7)
    df = spark.createDataFrame([row], "small double, large double, none double, path array<string>, empty array<string>, n int")
    got = as_strings(df).first()
    assert all(v is None or isinstance(v, str) for v in got)
    assert float(got.small) == row[0] and float(got.large) == row[1] and got.n == "7"
