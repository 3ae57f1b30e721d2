"""Schemas and fixed layouts shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Positions (0-based) of the named fields in a pipe-separated wire record.
WIRE_EQUIP_ADDR = 0
WIRE_ACCT_NBR = 2
WIRE_HSE_ID = 6
WIRE_NODE = 8
WIRE_SNR = 9
WIRE_EVENT_TIME = 12
WIRE_SERL_NBR = 13
WIRE_CM_ICFR = 19
WIRE_RIPPLES = 20
WIRE_BANDWIDTH = 21
WIRE_PRE_EQ_TAP_9 = 22
WIRE_PRE_EQ_TAP_10 = 23
WIRE_FREE_TEXT = 24

# A record must carry at least this many fields; a full record has 25.
WIRE_MIN_FIELDS = 24
WIRE_FIELDS = 25

# Text layout of the event time in field 12, e.g. 07-FEB-26 18:45:09.
WIRE_TIME_PATTERN = "dd-MMM-yy HH:mm:ss"

READING_COLUMNS = [
    "seq",
    "equip_addr",
    "acct_nbr",
    "hse_id",
    "node",
    "equip_stats_snr_val",
    "event_ts",
    "serl_nbr",
    "cm_icfr",
    "ripples",
    "upstrm_chnl_bandwidth",
    "pre_eq_tap_9",
    "pre_eq_tap_10",
    "inhome_wiring_flag",
    "mer_flag",
]

READING_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("equip_addr", T.StringType()),
        T.StructField("acct_nbr", T.StringType()),
        T.StructField("hse_id", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("equip_stats_snr_val", T.FloatType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("serl_nbr", T.StringType()),
        T.StructField("cm_icfr", T.FloatType()),
        T.StructField("ripples", T.IntegerType()),
        T.StructField("upstrm_chnl_bandwidth", T.FloatType()),
        T.StructField("pre_eq_tap_9", T.FloatType()),
        T.StructField("pre_eq_tap_10", T.FloatType()),
        T.StructField("inhome_wiring_flag", T.IntegerType()),
        T.StructField("mer_flag", T.IntegerType()),
    ]
)

WIRE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("recv_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("packet_id", T.LongType()),
        T.StructField("landed_ts", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

DEVICE_COLUMNS = [
    "id",
    "device_type",
    "gnis_id",
    "latitude",
    "longitude",
    "house_id",
    "node_number",
    "upstream_device_id",
]

# The device file as it is delivered: a header line, then these columns.
DEVICE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("gnis_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("house_id", T.StringType()),
        T.StructField("node_number", T.StringType()),
        T.StructField("upstream_device_id", T.StringType()),
    ]
)

# Headerless household path file written for the streaming job.
HOUSEHOLD_PATH_FILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("house_id", T.StringType()),
        T.StructField("gnis_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("node_number", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)

# One JSON object per device, every value as text, for the lookup loader.
DEVICE_JSON_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DEVICE_COLUMNS]
    + [
        T.StructField("node_path", T.StringType()),
        T.StructField("children", T.MapType(T.StringType(), T.StringType())),
    ]
)

LOOKUP_COLUMNS = DEVICE_COLUMNS + ["node_path", "mer_flag", "topology_level"]

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("gnis_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("house_id", T.StringType()),
        T.StructField("node_number", T.StringType()),
        T.StructField("upstream_device_id", T.StringType()),
        T.StructField("node_path", T.ArrayType(T.StringType())),
        T.StructField("mer_flag", T.IntegerType()),
        T.StructField("topology_level", T.IntegerType()),
    ]
)

HEALTH_COLUMNS = ["id", "level", "total", "red", "flag"]

HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("total", T.LongType()),
        T.StructField("red", T.LongType()),
        T.StructField("flag", T.IntegerType()),
    ]
)

LEVEL_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("device_of_interest", T.StringType()),
        T.StructField("mer_flag", T.IntegerType()),
        T.StructField("next_device_of_interest", T.StringType()),
        T.StructField("topology_level", T.IntegerType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Tutorial file: semicolon-separated, texts in double quotes.
SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("balance", T.IntegerType()),
    ]
)
