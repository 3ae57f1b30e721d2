"""Reference SQL (DuckDB) for the drill-down jobs, used by the tests."""

from plantwatch.plans.base_sql import with_base

LOOKUP_LIST = (
    "id, device_type, gnis_id, latitude, longitude, house_id, node_number, upstream_device_id, node_path, "
    "mer_flag, topology_level"
)

DEVICE_LOOKUP_SQL = with_base() + f"SELECT {LOOKUP_LIST} FROM lookup"

UPSTREAM_DEVICES_SQL = with_base() + """
SELECT u.request_id, u.hop, l.id, l.device_type, l.gnis_id, l.latitude, l.longitude, l.house_id, l.node_number,
       l.mer_flag
FROM up_rows u JOIN lookup l ON l.id = u.id"""

DOWNSTREAM_DEVICES_SQL = with_base() + """
SELECT d.request_id, d.id, d.hop, l.device_type, l.upstream_device_id, l.house_id, l.mer_flag
FROM down_rows d JOIN lookup l ON l.id = d.id"""

TRAVERSAL_SUMMARY_SQL = with_base(
    """
both_ways AS (
  SELECT request_id, 'upstream' AS direction, hop, id FROM up_rows
  UNION ALL SELECT request_id, 'downstream', hop, id FROM down_rows
)"""
) + """
SELECT request_id, direction, CAST(hop AS INTEGER) AS hop, CAST(count(*) AS BIGINT) AS devices,
       list_sort(list(id)) AS ids
FROM both_ways GROUP BY request_id, direction, hop"""

DEVICE_BY_ID_SQL = with_base() + f"""
SELECT r.request_id, {', '.join('l.' + c.strip() for c in LOOKUP_LIST.split(','))}
FROM requests r JOIN lookup l ON l.id = r.device_id"""

DEVICES_BY_IDS_SQL = with_base() + """
SELECT id, device_type, gnis_id, latitude, longitude, house_id, node_number, upstream_device_id, mer_flag
FROM lookup WHERE id IN (SELECT device_id FROM requests)"""

FLAGGED_DEVICES_SQL = with_base() + """
SELECT id, device_type, latitude, longitude, house_id, mer_flag FROM lookup WHERE mer_flag = 1 ORDER BY id LIMIT 10"""

CHILDREN_OF_SQL = with_base() + """
SELECT r.request_id, d.id, d.device_type FROM requests r JOIN clean_devices d ON d.upstream_device_id = r.device_id"""

DRILL_REQUEST_SUMMARY_SQL = with_base() + """
SELECT r.request_id, r.device_id, EXISTS (SELECT 1 FROM lookup l WHERE l.id = r.device_id) AS found,
       CAST((SELECT count(*) FROM up_rows u WHERE u.request_id = r.request_id) AS BIGINT) AS upstream,
       CAST((SELECT count(*) FROM down_rows d WHERE d.request_id = r.request_id) AS BIGINT) AS downstream,
       CAST((SELECT count(*) FROM down_rows d JOIN lookup l ON l.id = d.id
             WHERE d.request_id = r.request_id AND l.mer_flag = 1) AS BIGINT) AS red_downstream
FROM requests r"""

RED_DEVICES_BY_TYPE_SQL = with_base() + """
SELECT device_type, CAST(count(*) AS BIGINT) AS devices, CAST(count(mer_flag) AS BIGINT) AS reporting,
       CAST(count(*) FILTER (WHERE mer_flag = 1) AS BIGINT) AS red
FROM lookup GROUP BY device_type"""

UPSTREAM_ROUTE_SQL = with_base() + """
SELECT f.request_id,
       COALESCE((SELECT list({'lat': l.latitude, 'lng': l.longitude} ORDER BY u.hop)
                 FROM up_rows u JOIN lookup l ON l.id = u.id
                 WHERE u.request_id = f.request_id AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL), []) AS route,
       CAST((SELECT count(*) FROM up_rows u JOIN lookup l ON l.id = u.id
             WHERE u.request_id = f.request_id AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL) AS INTEGER)
         AS points
FROM found f"""

_CHOSEN_CHAINS = """
chosen AS (
  SELECT request_id, id, hop FROM (
    SELECT d.*, row_number() OVER (PARTITION BY request_id ORDER BY hop, id) AS rn FROM down_rows d
  ) WHERE rn <= 300
),
chain AS (
  SELECT c.request_id, c.id, c.hop, 0 AS pos, c.id AS device FROM chosen c
  UNION ALL
  SELECT c.request_id, c.id, c.hop, CAST(u.pos AS INTEGER), u.anc
  FROM chosen c JOIN lookup l ON l.id = c.id, UNNEST(l.node_path) WITH ORDINALITY AS u(anc, pos)
  WHERE u.pos <= c.hop
)"""

DOWNSTREAM_ROUTES_SQL = with_base(_CHOSEN_CHAINS) + """
SELECT c.request_id, c.id, c.hop,
       COALESCE(list({'lat': l.latitude, 'lng': l.longitude} ORDER BY c.pos)
                FILTER (WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL), []) AS route
FROM chain c LEFT JOIN lookup l ON l.id = c.device
GROUP BY c.request_id, c.id, c.hop"""

ROUTE_SEGMENTS_SQL = with_base(
    _CHOSEN_CHAINS,
    """
segs AS (
  SELECT DISTINCT a.request_id, a.device AS from_id, b.device AS to_id
  FROM chain a JOIN chain b ON a.request_id = b.request_id AND a.id = b.id AND b.pos = a.pos + 1
)""",
) + """
SELECT s.request_id, s.from_id, s.to_id, f.latitude AS from_lat, f.longitude AS from_lng,
       t.latitude AS to_lat, t.longitude AS to_lng
FROM segs s JOIN lookup f ON f.id = s.from_id JOIN lookup t ON t.id = s.to_id
WHERE f.latitude IS NOT NULL AND f.longitude IS NOT NULL AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL"""

MAP_MARKERS_SQL = with_base() + """
SELECT x.request_id, l.id, l.gnis_id, l.device_type, l.latitude, l.longitude,
       CASE WHEN l.mer_flag = 1 THEN '#FF0000' ELSE '#008000' END AS color,
       'id: ' || l.id || ', gnis: ' || COALESCE(l.gnis_id, '') || ', type: ' || COALESCE(l.device_type, '') AS label
FROM (SELECT request_id, id FROM up_rows UNION SELECT request_id, id FROM down_rows) x
JOIN lookup l ON l.id = x.id
WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL"""
