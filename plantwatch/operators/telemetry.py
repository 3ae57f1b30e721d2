"""Telemetry operators: parse wire records, score them, keep the latest per modem.

A wire record is one pipe-separated line.  Parsing is a single narrow
projection (split, pick fields, checked casts), so it runs inside whole-stage
codegen on the executors.  Repeated deliveries of a message carry the same
``seq`` and identical content; where counts matter the readings are made
distinct on ``seq`` after the wide free-text field has been dropped, so the
shuffle moves only the narrow typed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch import schemas as S
from plantwatch.functions.rules import (
    ICFR_MIN,
    RIPPLES_MAX,
    SNR_BOUND,
    TAP9_MIN,
    TAP10_MIN,
    signal_flag,
    wiring_flag,
)
from plantwatch.functions.text import exact_or_null
from plantwatch.functions.wire import (
    decimal_text_as_float,
    event_time,
    format_event_time,
    is_decimal_text,
    is_whole_number_text,
    whole_number_text_as_int,
    wire_field,
    wire_fields,
)

# Wire fields that must read as 32-bit decimals, and the one that must be a whole number.
_DECIMAL_FIELDS = (S.WIRE_SNR, S.WIRE_CM_ICFR, S.WIRE_BANDWIDTH, S.WIRE_PRE_EQ_TAP_9, S.WIRE_PRE_EQ_TAP_10)
_WHOLE_FIELDS = (S.WIRE_RIPPLES,)

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"


def is_blank(value: Column | str) -> Column:
    """True for a NULL value or one that is empty after trimming white space."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.rlike(r"^\s*$"), F.lit(True))


def record_check(fields: Column) -> tuple[Column, Column]:
    """(valid, reason) for a split record; reason is NULL for valid records."""
    enough = F.size(fields) >= F.lit(S.WIRE_MIN_FIELDS)
    numbers_ok = F.lit(True)
    for i in _DECIMAL_FIELDS:
        numbers_ok = numbers_ok & is_decimal_text(wire_field(fields, i))
    for i in _WHOLE_FIELDS:
        numbers_ok = numbers_ok & is_whole_number_text(wire_field(fields, i))
    valid = enough & numbers_ok
    reason = (
        F.when(~enough, F.lit(REASON_TOO_FEW_FIELDS))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
        .otherwise(F.lit(None).cast("string"))
    )
    return valid, reason


def reading_values(
    fields: Column,
    snr_bound: float = SNR_BOUND,
    icfr_min: float = ICFR_MIN,
    ripples_max: float = RIPPLES_MAX,
    tap9_min: float = TAP9_MIN,
    tap10_min: float = TAP10_MIN,
) -> list[Column]:
    """Typed reading columns (all but ``seq``) read from a split record."""
    snr = decimal_text_as_float(wire_field(fields, S.WIRE_SNR))
    icfr = decimal_text_as_float(wire_field(fields, S.WIRE_CM_ICFR))
    ripples = whole_number_text_as_int(wire_field(fields, S.WIRE_RIPPLES))
    tap9 = decimal_text_as_float(wire_field(fields, S.WIRE_PRE_EQ_TAP_9))
    tap10 = decimal_text_as_float(wire_field(fields, S.WIRE_PRE_EQ_TAP_10))
    return [
        exact_or_null(wire_field(fields, S.WIRE_EQUIP_ADDR)).alias("equip_addr"),
        exact_or_null(wire_field(fields, S.WIRE_ACCT_NBR)).alias("acct_nbr"),
        exact_or_null(wire_field(fields, S.WIRE_HSE_ID)).alias("hse_id"),
        exact_or_null(wire_field(fields, S.WIRE_NODE)).alias("node"),
        snr.alias("equip_stats_snr_val"),
        event_time(wire_field(fields, S.WIRE_EVENT_TIME)).alias("event_ts"),
        exact_or_null(wire_field(fields, S.WIRE_SERL_NBR)).alias("serl_nbr"),
        icfr.alias("cm_icfr"),
        ripples.alias("ripples"),
        decimal_text_as_float(wire_field(fields, S.WIRE_BANDWIDTH)).alias("upstrm_chnl_bandwidth"),
        tap9.alias("pre_eq_tap_9"),
        tap10.alias("pre_eq_tap_10"),
        wiring_flag(icfr, ripples, tap9, tap10, icfr_min, ripples_max, tap9_min, tap10_min).alias(
            "inhome_wiring_flag"
        ),
        signal_flag(snr, snr_bound).alias("mer_flag"),
    ]


def split_once(messages: DataFrame, value_col: str) -> DataFrame:
    """Non-blank messages with their split record in ``_fields``.

    The split is produced by a one-element ``explode``: filters on the fields
    cannot be pushed below a generator, so each record (up to several KB) is
    split once instead of once per field test.
    """
    return messages.filter(~is_blank(value_col)).select("*", F.explode(F.array(wire_fields(value_col))).alias("_fields"))


def _checked(messages: DataFrame, value_col: str) -> DataFrame:
    valid, reason = record_check(F.col("_fields"))
    return split_once(messages, value_col).withColumn("_valid", valid).withColumn("_reason", reason)


def valid_readings(checked: DataFrame, snr_bound: float = SNR_BOUND, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of the valid rows of checked messages (repeats not removed)."""
    return checked.filter(F.col("_valid")).select(
        F.col("seq").cast("long").alias("seq"), *reading_values(F.col("_fields"), snr_bound), *keep
    )


def rejects_of(checked: DataFrame, value_col: str = "value") -> DataFrame:
    """Rejected rows of checked messages: (seq, value, reason), one per seq."""
    return checked.filter(~F.col("_valid")).select(
        F.col("seq").cast("long").alias("seq"), F.col(value_col).alias("value"), F.col("_reason").alias("reason")
    ).dropDuplicates(["seq"])


def triage(messages: DataFrame, value_col: str = "value", snr_bound: float = SNR_BOUND) -> DataFrame:
    """One narrow row per non-blank message: typed reading columns, ``_valid``, ``_reason``,
    and the raw text only for rejected messages.

    Parsing happens once; a job that needs both readings and rejects can
    persist this and use :func:`triaged_readings` and :func:`triaged_rejects`.
    """
    checked = _checked(messages, value_col)
    return checked.select(
        F.col("seq").cast("long").alias("seq"),
        *reading_values(F.col("_fields"), snr_bound),
        "_valid",
        "_reason",
        F.when(~F.col("_valid"), F.col(value_col)).alias("_rejected"),
    )


def triaged_readings(triaged: DataFrame) -> DataFrame:
    """Valid readings of :func:`triage` output (repeats not removed)."""
    return triaged.filter(F.col("_valid")).select(*S.READING_COLUMNS)


def triaged_rejects(triaged: DataFrame) -> DataFrame:
    """Rejected messages of :func:`triage` output: (seq, value, reason), one per seq."""
    return triaged.filter(~F.col("_valid")).select(
        "seq", F.col("_rejected").alias("value"), F.col("_reason").alias("reason")
    ).dropDuplicates(["seq"])


def parse_readings(
    messages: DataFrame,
    value_col: str = "value",
    distinct: bool = True,
    snr_bound: float = SNR_BOUND,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed readings of every valid message, with both rule flags.

    ``messages`` needs ``seq`` and the record text.  Blank records are skipped
    and invalid ones left out (see :func:`reading_rejects`).  With
    ``distinct`` the result has one row per ``seq``; jobs that keep only the
    latest row per modem can skip it, since a repeated message changes nothing
    there.  ``keep`` names message columns to carry along (e.g. ``recv_ts``).
    """
    readings = valid_readings(_checked(messages, value_col), snr_bound, keep)
    return readings.distinct() if distinct else readings


def reading_rejects(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that cannot be parsed, with the reason; blank ones are ignored."""
    return rejects_of(_checked(messages, value_col), value_col)


def signal_flags(readings: DataFrame, snr_bound: float = SNR_BOUND) -> DataFrame:
    """Re-apply the signal rule with another bound: (seq, hse_id, equip_addr, mer_flag)."""
    return readings.select("seq", "hse_id", "equip_addr", signal_flag("equip_stats_snr_val", snr_bound).alias("mer_flag"))


def wiring_flags(
    readings: DataFrame,
    icfr_min: float = ICFR_MIN,
    ripples_max: float = RIPPLES_MAX,
    tap9_min: float = TAP9_MIN,
    tap10_min: float = TAP10_MIN,
) -> DataFrame:
    """Re-apply the in-home wiring rule with other thresholds: (seq, inhome_wiring_flag)."""
    flag = wiring_flag("cm_icfr", "ripples", "pre_eq_tap_9", "pre_eq_tap_10", icfr_min, ripples_max, tap9_min, tap10_min)
    return readings.select("seq", flag.alias("inhome_wiring_flag"))


def _number_text(c: str) -> Column:
    # Shortest decimal text that reads back as the same 32-bit float.
    return F.col(c).cast("string")


def wire_record_text() -> Column:
    """A reading's columns as a 25-field wire record; unnamed fields and NULLs empty, nothing escaped."""
    named = {
        S.WIRE_EQUIP_ADDR: F.col("equip_addr"),
        S.WIRE_ACCT_NBR: F.col("acct_nbr"),
        S.WIRE_HSE_ID: F.col("hse_id"),
        S.WIRE_NODE: F.col("node"),
        S.WIRE_SNR: _number_text("equip_stats_snr_val"),
        S.WIRE_EVENT_TIME: format_event_time("event_ts"),
        S.WIRE_SERL_NBR: F.col("serl_nbr"),
        S.WIRE_CM_ICFR: _number_text("cm_icfr"),
        S.WIRE_RIPPLES: F.col("ripples").cast("string"),
        S.WIRE_BANDWIDTH: _number_text("upstrm_chnl_bandwidth"),
        S.WIRE_PRE_EQ_TAP_9: _number_text("pre_eq_tap_9"),
        S.WIRE_PRE_EQ_TAP_10: _number_text("pre_eq_tap_10"),
    }
    parts = [F.coalesce(named.get(i, F.lit("")), F.lit("")) for i in range(S.WIRE_FIELDS)]
    return F.concat_ws("|", *parts)


def encode_records(readings: DataFrame) -> DataFrame:
    """Write readings back as wire records: (seq, value).  Parsing the text again gives the same reading."""
    return readings.select("seq", wire_record_text().alias("value"))


def latest_flags(readings: DataFrame) -> DataFrame:
    """Last signal flag per (hse_id, equip_addr) by ``seq``: (hse_id, equip_addr, seq, mer_flag).

    One hash aggregation (fixed-width buffers) with map-side partial
    aggregation, so a chatty modem or a hot household is combined before the
    shuffle.  NULL ids form their own group.
    """
    return readings.groupBy("hse_id", "equip_addr").agg(
        F.max("seq").alias("seq"), F.max_by("mer_flag", "seq").alias("mer_flag")
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """The whole latest reading per (hse_id, equip_addr), the greatest ``seq`` winning."""
    cols = [c for c in S.READING_COLUMNS if c != "seq"]
    last = F.max(F.struct("seq", *cols)).alias("_last")
    return readings.groupBy("hse_id", "equip_addr").agg(last).select(
        *[F.col(f"_last.{c}").alias(c) for c in S.READING_COLUMNS]
    )


def readings_per_node(readings: DataFrame) -> DataFrame:
    """Valid readings per reported node (NULL is its own group): (node, readings)."""
    return readings.groupBy("node").agg(F.count(F.lit(1)).alias("readings"))


def approx_modems_per_node(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct modems per node: (node, modems_estimate).

    Each group keeps a fixed-size sketch, so memory does not grow with the
    number of modems; ``rsd`` is the relative standard deviation.
    """
    est = F.approx_count_distinct("equip_addr", rsd).cast("double").alias("modems_estimate")
    return readings.groupBy("node").agg(est)


def sample_readings(latest: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` latest readings by (hse_id, equip_addr), NULLs first (a top-k)."""
    order = [F.col("hse_id").asc_nulls_first(), F.col("equip_addr").asc_nulls_first()]
    return latest.orderBy(*order).limit(n).select(*S.READING_COLUMNS)


def unknown_house_readings(readings: DataFrame, households: DataFrame) -> DataFrame:
    """Households that report but have no household device: (hse_id, readings, modems, last_seq)."""
    known = households.select(F.col("house_id").alias("hse_id")).filter(F.col("hse_id").isNotNull()).distinct()
    unknown = readings.join(known, "hse_id", "left_anti")
    return unknown.groupBy("hse_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("equip_addr").alias("modems"),
        F.max("seq").alias("last_seq"),
    )


def reading_lag_report(readings: DataFrame, lag_seconds: float = 3600.0) -> DataFrame:
    """Per topic: readings, those whose event time lags the receive time by more than ``lag_seconds``,
    readings without a readable event time, and the greatest lag in seconds.

    ``readings`` needs ``topic``, ``recv_ts`` and ``event_ts``.  Delayed or
    replayed telemetry shows up here before it skews the roll-up.
    """
    lag = F.unix_micros(F.col("recv_ts").cast("timestamp")) - F.unix_micros(F.col("event_ts"))
    lag_s = (lag / F.lit(1_000_000.0)).alias("_lag")
    return (
        readings.select("topic", lag_s)
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).cast("long").alias("readings"),
            F.count(F.when(F.col("_lag") > F.lit(float(lag_seconds)), 1)).cast("long").alias("lagged"),
            F.count(F.when(F.col("_lag").isNull(), 1)).cast("long").alias("untimed"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def silent_modems(readings: DataFrame, idle_seconds: float, clock_source: DataFrame | None = None) -> DataFrame:
    """Modems not heard from for more than ``idle_seconds`` before the latest receive time.

    Returns (hse_id, equip_addr, last_seq, last_recv_ts, silent_seconds).  The
    clock is computed once as a scalar subquery.
    """
    source = clock_source if clock_source is not None else readings
    now = source.select(F.max(F.col("recv_ts").cast("timestamp"))).scalar()
    last = readings.groupBy("hse_id", "equip_addr").agg(
        F.max("seq").alias("last_seq"), F.max("recv_ts").alias("last_recv_ts")
    )
    micros = F.unix_micros(now) - F.unix_micros(F.col("last_recv_ts").cast("timestamp"))
    silent = micros / F.lit(1_000_000.0)
    return last.select("hse_id", "equip_addr", "last_seq", "last_recv_ts", silent.alias("silent_seconds")).filter(
        F.col("silent_seconds") > F.lit(float(idle_seconds))
    )
