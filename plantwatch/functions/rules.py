"""Fault rules on modem measurements, and the majority vote used by the roll-up.

Measurements are 32-bit floats and are compared as such: 31.9999999 is 32.0 as
a float and therefore not below 32.  Spark orders NaN above every number, so a
NaN would pass a ``>=`` test; the rules exclude NaN explicitly so that a NaN
measurement always fails its comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds of the two rules and of the vote.
SNR_BOUND = 32.0
ICFR_MIN = 4.0
RIPPLES_MAX = 2
TAP9_MIN = -10.0
TAP10_MIN = -15.0
VOTE_THRESHOLD = 0.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _f32(v: float) -> Column:
    return F.lit(v).cast("float")


def _at_least(x: Column, bound: float) -> Column:
    return ~F.isnan(x) & (x >= _f32(bound))


def signal_flag(snr: Column | str = "equip_stats_snr_val", snr_bound: float = SNR_BOUND) -> Column:
    """1 when the signal-to-noise ratio is below the bound (as 32-bit floats), else 0."""
    x = _col(snr).cast("float")
    return F.when(~F.isnan(x) & (x < _f32(snr_bound)), 1).otherwise(0).cast("int")


def wiring_flag(
    cm_icfr: Column | str = "cm_icfr",
    ripples: Column | str = "ripples",
    pre_eq_tap_9: Column | str = "pre_eq_tap_9",
    pre_eq_tap_10: Column | str = "pre_eq_tap_10",
    icfr_min: float = ICFR_MIN,
    ripples_max: float = RIPPLES_MAX,
    tap9_min: float = TAP9_MIN,
    tap10_min: float = TAP10_MIN,
) -> Column:
    """1 when all four in-home wiring conditions hold, else 0; NaN fails its test."""
    r = _col(ripples).cast("float")
    ok = (
        _at_least(_col(cm_icfr).cast("float"), icfr_min)
        & ~F.isnan(r)
        & (r <= _f32(ripples_max))
        & _at_least(_col(pre_eq_tap_9).cast("float"), tap9_min)
        & _at_least(_col(pre_eq_tap_10).cast("float"), tap10_min)
    )
    return F.when(F.coalesce(ok, F.lit(False)), 1).otherwise(0).cast("int")


def vote_flag(red: Column | str = "red", total: Column | str = "total", threshold: float = VOTE_THRESHOLD) -> Column:
    """1 when red / total reaches the threshold (a tie is red), else 0."""
    ratio = F.try_divide(_col(red).cast("double"), _col(total).cast("double"))
    return F.when(F.coalesce(ratio >= F.lit(float(threshold)), F.lit(False)), 1).otherwise(0).cast("int")
