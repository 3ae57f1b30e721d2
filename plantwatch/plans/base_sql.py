"""Shared parts of the reference SQL (DuckDB dialect) used to test the jobs.

The statements read the input tables as views under their own names and
restate each job's definition independently of the Spark code: the device
tree is walked with a recursive CTE, one parent at a time, instead of by
pointer doubling.  ``WITH_BASE`` opens a WITH clause that defines:

* ``clean_devices`` - trimmed, empty-as-NULL device rows, last row per id;
* ``device_paths`` - (id, node_path, depth, in_cycle);
* ``homes`` - household devices with their paths;
* ``messages`` - one row per delivered message;
* ``readings`` - valid typed readings with both flags;
* ``latest_flags`` - last flag per (hse_id, equip_addr);
* ``health`` - (id, level, total, red, flag) weighted by modems;
* ``lookup`` - devices with path, status flag and level.
"""

# A decimal number (NaN and infinity allowed) and a whole number, as the parser accepts them.
DECIMAL_RE = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii]nf(inity)?)"
WHOLE_RE = r"[+-]?[0-9]+"


def _clean(c: str) -> str:
    return f"NULLIF(regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g'), '') AS {c}"


CLEAN_DEVICES_CTE = f"""
clean_rows AS (
  SELECT CAST(row_no AS BIGINT) AS row_no, {_clean('id')}, {_clean('device_type')}, {_clean('gnis_id')},
         CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
         {_clean('house_id')}, {_clean('node_number')}, {_clean('upstream_device_id')}
  FROM devices
),
clean_devices AS (
  SELECT row_no, id, device_type, gnis_id, latitude, longitude, house_id, node_number, upstream_device_id
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_no DESC) AS rn FROM clean_rows)
  WHERE rn = 1
)"""

DEVICE_PATHS_CTE = """
edges AS (
  SELECT d.id, CASE WHEN p.id IS NOT NULL THEN d.upstream_device_id END AS parent
  FROM clean_devices d LEFT JOIN clean_devices p ON p.id = d.upstream_device_id
),
walk(id, cur, path, cyc) AS (
  SELECT id, parent,
         CASE WHEN parent IS NULL THEN CAST([] AS VARCHAR[]) ELSE [parent] END,
         COALESCE(parent = id, false)
  FROM edges
  UNION ALL
  SELECT w.id, e.parent, list_append(w.path, e.parent), e.parent = w.id OR list_contains(w.path, e.parent)
  FROM walk w JOIN edges e ON e.id = w.cur
  WHERE NOT w.cyc AND e.parent IS NOT NULL
),
walk_end AS (
  SELECT id, bool_or(cyc) AS in_cycle, arg_max(path, len(path)) AS path FROM walk GROUP BY id
),
device_paths AS (
  SELECT id,
         CASE WHEN in_cycle THEN NULL ELSE path END AS node_path,
         CASE WHEN in_cycle THEN NULL ELSE CAST(len(path) AS INTEGER) END AS depth,
         in_cycle
  FROM walk_end
),
homes AS (
  SELECT d.*, p.node_path, p.in_cycle FROM clean_devices d JOIN device_paths p USING (id)
  WHERE d.house_id IS NOT NULL
)"""


def _dec(i: int) -> str:
    return f"regexp_full_match(trim(f[{i + 1}]), '{DECIMAL_RE}')"


READINGS_CTE = f"""
messages AS (
  SELECT DISTINCT seq, topic, recv_ts, value FROM wire_lines
),
checked AS (
  SELECT seq, recv_ts, value, string_split(value, '|') AS f FROM messages
  WHERE NOT regexp_full_match(COALESCE(value, ''), '\\s*')
),
judged AS (
  SELECT *, len(f) >= 24 AS enough,
         COALESCE({_dec(9)} AND {_dec(19)} AND {_dec(21)} AND {_dec(22)} AND {_dec(23)}
                  AND regexp_full_match(trim(f[21]), '{WHOLE_RE}') AND TRY_CAST(trim(f[21]) AS INTEGER) IS NOT NULL,
                  false) AS numbers_ok
  FROM checked
),
typed AS (
  SELECT seq, recv_ts,
         NULLIF(f[1], '') AS equip_addr, NULLIF(f[3], '') AS acct_nbr, NULLIF(f[7], '') AS hse_id,
         NULLIF(f[9], '') AS node, CAST(trim(f[10]) AS FLOAT) AS equip_stats_snr_val,
         try_strptime(trim(f[13]), '%d-%b-%y %H:%M:%S') AS event_ts, NULLIF(f[14], '') AS serl_nbr,
         CAST(trim(f[20]) AS FLOAT) AS cm_icfr, CAST(trim(f[21]) AS INTEGER) AS ripples,
         CAST(trim(f[22]) AS FLOAT) AS upstrm_chnl_bandwidth, CAST(trim(f[23]) AS FLOAT) AS pre_eq_tap_9,
         CAST(trim(f[24]) AS FLOAT) AS pre_eq_tap_10
  FROM judged WHERE enough AND numbers_ok
),
readings AS (
  SELECT seq, equip_addr, acct_nbr, hse_id, node, equip_stats_snr_val, event_ts, serl_nbr, cm_icfr, ripples,
         upstrm_chnl_bandwidth, pre_eq_tap_9, pre_eq_tap_10,
         CASE WHEN NOT isnan(cm_icfr) AND cm_icfr >= CAST(4 AS FLOAT) AND ripples <= 2
                   AND NOT isnan(pre_eq_tap_9) AND pre_eq_tap_9 >= CAST(-10 AS FLOAT)
                   AND NOT isnan(pre_eq_tap_10) AND pre_eq_tap_10 >= CAST(-15 AS FLOAT) THEN 1 ELSE 0 END
           AS inhome_wiring_flag,
         CASE WHEN NOT isnan(equip_stats_snr_val) AND equip_stats_snr_val < CAST(32 AS FLOAT) THEN 1 ELSE 0 END
           AS mer_flag,
         recv_ts
  FROM typed
),
latest_flags AS (
  SELECT hse_id, equip_addr, max(seq) AS seq, arg_max(mer_flag, seq) AS mer_flag
  FROM readings GROUP BY hse_id, equip_addr
)"""


def health_cte(flags: str = "latest_flags", name: str = "health") -> str:
    """Modem-weighted health at levels 0-2 from a (hse_id, equip_addr, mer_flag) relation."""
    return f"""
{name}_votes AS (
  SELECT hse_id, count(*) AS total, sum(mer_flag) AS red FROM {flags} GROUP BY hse_id
),
{name}_base AS (
  SELECT h.id, h.node_path, v.total, v.red FROM homes h JOIN {name}_votes v ON v.hse_id = h.house_id
),
{name}_spread AS (
  SELECT id, 0 AS level, total, red FROM {name}_base
  UNION ALL SELECT node_path[1], 1, total, red FROM {name}_base WHERE len(node_path) >= 1
  UNION ALL SELECT node_path[2], 2, total, red FROM {name}_base WHERE len(node_path) >= 2
),
{name} AS (
  SELECT id, CAST(level AS INTEGER) AS level, CAST(sum(total) AS BIGINT) AS total, CAST(sum(red) AS BIGINT) AS red,
         CASE WHEN CAST(sum(red) AS DOUBLE) / CAST(sum(total) AS DOUBLE) >= 0.5 THEN 1 ELSE 0 END AS flag
  FROM {name}_spread GROUP BY id, level
)"""


STATUS_LOOKUP_CTE = """
status AS (
  SELECT id, CAST(max(level) AS INTEGER) AS level, CAST(sum(total) AS BIGINT) AS total,
         CAST(sum(red) AS BIGINT) AS red,
         CASE WHEN CAST(sum(red) AS DOUBLE) / CAST(sum(total) AS DOUBLE) >= 0.5 THEN 1 ELSE 0 END AS flag
  FROM health GROUP BY id
),
lookup AS (
  SELECT d.id, d.device_type, d.gnis_id, d.latitude, d.longitude, d.house_id, d.node_number,
         d.upstream_device_id, p.node_path, s.flag AS mer_flag, s.level AS topology_level
  FROM clean_devices d JOIN device_paths p USING (id) LEFT JOIN status s USING (id)
),
requests AS (
  SELECT request_id, regexp_replace(device_id, '^\\s+|\\s+$', '', 'g') AS device_id FROM drill_requests
),
found AS (
  SELECT r.request_id, r.device_id, l.node_path FROM requests r JOIN lookup l ON l.id = r.device_id
),
closure AS (
  SELECT l.id, u.ancestor, CAST(u.hop AS INTEGER) AS hop
  FROM lookup l, UNNEST(l.node_path) WITH ORDINALITY AS u(ancestor, hop)
  WHERE l.node_path IS NOT NULL
),
up_rows AS (
  SELECT f.request_id, 0 AS hop, f.device_id AS id FROM found f
  UNION ALL
  SELECT f.request_id, CAST(u.hop AS INTEGER), u.anc FROM found f, UNNEST(f.node_path) WITH ORDINALITY AS u(anc, hop)
),
down_rows AS (
  SELECT f.request_id, c.id, c.hop FROM found f JOIN closure c ON c.ancestor = f.device_id
)"""

WITH_BASE = (
    "WITH RECURSIVE "
    + CLEAN_DEVICES_CTE.strip()
    + ",\n"
    + DEVICE_PATHS_CTE.strip()
    + ",\n"
    + READINGS_CTE.strip()
    + ",\n"
    + health_cte().strip()
    + ",\n"
    + STATUS_LOOKUP_CTE.strip()
)


def with_base(*extra_ctes: str) -> str:
    """``WITH_BASE`` followed by more CTE definitions."""
    parts = [WITH_BASE] + [c.strip() for c in extra_ctes]
    return ",\n".join(parts) + "\n"
