"""Landed binary packets: split into wire records and parse them like broker telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch.operators.telemetry import is_blank, reading_values, record_check
from plantwatch.functions.wire import wire_fields

REASON_NOT_UTF8 = "not_utf8"

PAYLOAD_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("packet_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _utf8_ok():
    return F.coalesce(F.expr("is_valid_utf8(cast(content as string))"), F.lit(False))


def payload_lines(packets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(packet_id, line_no, line): valid UTF-8 packets split at '\\n', a final '\\r' removed, blanks skipped.

    ``keep`` names packet columns to carry along.
    """
    text = packets.filter(_utf8_ok()).select("packet_id", *keep, F.col("content").cast("string").alias("_text"))
    pieces = text.select("packet_id", *keep, F.posexplode(F.split("_text", "\n", -1)).alias("_pos", "_piece"))
    return pieces.select(
        "packet_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("_piece", "\r$", "").alias("line"),
        *keep,
    ).filter(~is_blank("line"))


def payload_readings(packets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records of every packet: (packet_id, line_no, reading columns except seq), and the packet columns in ``keep``."""
    lines = payload_lines(packets, keep).withColumn("_f", wire_fields("line"))
    valid, _ = record_check(F.col("_f"))
    return lines.filter(valid).select("packet_id", "line_no", *reading_values(F.col("_f")), *keep)


def payload_rejects(packets: DataFrame) -> DataFrame:
    """Undecodable packets (whole) and unparsable lines, with the reason."""
    bad_packets = packets.filter(~_utf8_ok()).select(
        "packet_id",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("value"),
        F.lit(REASON_NOT_UTF8).alias("reason"),
    )
    lines = payload_lines(packets).withColumn("_f", wire_fields("line"))
    valid, reason = record_check(F.col("_f"))
    bad_lines = lines.filter(~valid).select("packet_id", "line_no", F.col("line").alias("value"), reason.alias("reason"))
    return bad_packets.unionByName(bad_lines)


def start_payload_ingest(packets: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Stream packets into ``out_dir/readings`` and ``out_dir/quarantine``, one folder per batch.

    A replayed batch overwrites its own folders, so the output is exact after a restart.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            payload_readings(batch).write.mode("overwrite").parquet(f"{out_dir}/readings/batch={batch_id:012d}")
            payload_rejects(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id:012d}")
        finally:
            batch.unpersist()

    return (
        packets.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


__all__ = ["payload_lines", "payload_readings", "payload_rejects", "start_payload_ingest"]
