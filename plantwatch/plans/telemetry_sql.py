"""Reference SQL (DuckDB) for the telemetry jobs, used by the tests."""

from plantwatch.plans.base_sql import with_base

READING_LIST = (
    "seq, equip_addr, acct_nbr, hse_id, node, equip_stats_snr_val, event_ts, serl_nbr, cm_icfr, ripples, "
    "upstrm_chnl_bandwidth, pre_eq_tap_9, pre_eq_tap_10, inhome_wiring_flag, mer_flag"
)

PARSE_READINGS_SQL = with_base() + f"SELECT {READING_LIST} FROM readings"

READING_REJECTS_SQL = with_base() + """
SELECT seq, value, CASE WHEN NOT enough THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM judged WHERE NOT (enough AND numbers_ok)"""

SIGNAL_FLAGS_SQL = with_base() + "SELECT seq, hse_id, equip_addr, mer_flag FROM readings"

WIRING_FLAGS_SQL = with_base() + "SELECT seq, inhome_wiring_flag FROM readings"

LATEST_FLAGS_SQL = with_base() + "SELECT hse_id, equip_addr, seq, mer_flag FROM latest_flags"

LATEST_READINGS_SQL = with_base() + f"""
SELECT {READING_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY hse_id, equip_addr ORDER BY seq DESC) AS rn FROM readings
) WHERE rn = 1"""

READINGS_PER_NODE_SQL = with_base() + "SELECT node, CAST(count(*) AS BIGINT) AS readings FROM readings GROUP BY node"

UNKNOWN_HOUSE_READINGS_SQL = with_base() + """
SELECT hse_id, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT equip_addr) AS BIGINT) AS modems,
       max(seq) AS last_seq
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM clean_devices d WHERE d.house_id = r.hse_id)
GROUP BY hse_id"""

SAMPLE_READINGS_SQL = LATEST_READINGS_SQL.replace(
    "WHERE rn = 1", "WHERE rn = 1 ORDER BY hse_id ASC NULLS FIRST, equip_addr ASC NULLS FIRST LIMIT 100"
)

MODEM_FLAG_FLAPS_SQL = with_base(
    """
stepped AS (
  SELECT hse_id, equip_addr, seq, mer_flag,
         lag(mer_flag) OVER (PARTITION BY hse_id, equip_addr ORDER BY seq) AS prev
  FROM readings
)"""
) + """
SELECT hse_id, equip_addr, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> mer_flag) AS BIGINT) AS changes,
       CAST(sum(mer_flag) AS BIGINT) AS red_readings, arg_max(mer_flag, seq) AS last_flag
FROM stepped GROUP BY hse_id, equip_addr"""

READING_LAG_REPORT_SQL = with_base(
    """
timed AS (
  SELECT m.topic, (epoch_us(r.recv_ts) - epoch_us(r.event_ts)) / 1000000.0 AS lag
  FROM readings r JOIN (SELECT DISTINCT seq, topic FROM messages) m USING (seq)
)"""
) + """
SELECT topic, CAST(count(*) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS lagged,
       CAST(count(*) FILTER (WHERE lag IS NULL) AS BIGINT) AS untimed, max(lag) AS max_lag_seconds
FROM timed GROUP BY topic"""

SILENT_MODEMS_SQL = with_base(
    """
last_heard AS (
  SELECT hse_id, equip_addr, max(seq) AS last_seq, max(recv_ts) AS last_recv_ts FROM readings GROUP BY hse_id, equip_addr
),
clock AS (SELECT max(recv_ts) AS now FROM wire_lines)"""
) + """
SELECT hse_id, equip_addr, last_seq, last_recv_ts, (epoch_us(now) - epoch_us(last_recv_ts)) / 1000000.0 AS silent_seconds
FROM last_heard, clock
WHERE (epoch_us(now) - epoch_us(last_recv_ts)) / 1000000.0 > 86400"""
