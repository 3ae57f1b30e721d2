"""Streaming equals batch: any split into micro-batches, a restart, or a replayed batch."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from plantwatch.plans import exports_sql as XS
from plantwatch.plans import inputs
from plantwatch.sources.tables import read_table
from tests.conftest import data_dir, duck, duck_rows, spark_rows

PARTS = 4


def land_in_parts(spark, folder: str, parts: int = PARTS) -> list[str]:
    """Write wire_lines as ``parts`` Parquet files (one per later micro-batch), copies kept together."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_table(spark, folder, "wire_lines").withColumn("_part", F.abs(F.xxhash64("seq")) % parts)
    files = []
    for p in range(parts):
        tmp = f"{out}/tmp{p}"
        lines.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        files.append(f"{tmp}/{name}")
    return files


def move_into(files, landing):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, f"{landing}/part-{i:04d}.parquet")


def check_tables(job, folder):
    con = duck(folder)
    assert spark_rows(job.health.read()) == duck_rows(con, XS.DEVICE_HEALTH_STREAM_SQL)
    assert spark_rows(job.readings.read()) == duck_rows(con, XS.STREAM_READINGS_SQL)
    assert spark_rows(job.lookup.read()) == duck_rows(con, XS.STREAM_LOOKUP_SQL)
    assert spark_rows(job.level_status.read()) == duck_rows(con, XS.LEVEL_STATUS_TABLE_SQL)
    assert spark_rows(job.quarantine()) == duck_rows(con, XS.STREAM_QUARANTINE_SQL)


def _brute_force_payload(content: bytes, packet_id: int):
    """Plain-Python reading of one packet: (packet_id, line_no, equip_addr, hse_id, snr) of valid lines."""
    import re

    import numpy as np

    dec = re.compile(r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]|[Ii]nf(inity)?)")
    whole = re.compile(r"[+-]?\d+")
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return [], [(packet_id, None, None, "not_utf8")]
    good, bad = [], []
    for i, piece in enumerate(text.split("\n"), start=1):
        if piece.endswith("\r"):
            piece = piece[:-1]
        if piece.strip() == "":
            continue
        f = piece.split("|")
        if len(f) < 24:
            bad.append((packet_id, i, piece, "too_few_fields"))
            continue
        ok = all(dec.fullmatch(f[k].strip(" ")) for k in (9, 19, 21, 22, 23)) and whole.fullmatch(f[20].strip(" "))
        if not ok:
            bad.append((packet_id, i, piece, "bad_number"))
            continue
        snr = np.float32(f[9].strip(" "))
        good.append((packet_id, i, f[0] or None, f[6] or None, int(snr < np.float32(32))))
    return good, bad


def test_stored_topology_follows_files_inside_a_folder(spark, scratch_dir):
    from plantwatch.plans import inputs

    folder = tempfile.mkdtemp(dir=scratch_dir)
    devices = spark.read.parquet(f"{data_dir('sf0.001')}/devices.parquet")
    devices.limit(20).coalesce(1).write.parquet(f"{folder}/devices.parquet")
    before = inputs.topology(spark, folder).count()
    devices.coalesce(1).write.mode("append").parquet(f"{folder}/devices.parquet")
    assert inputs.topology(spark, folder).count() > before
