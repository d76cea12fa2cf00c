"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes the same rows as the job of the same name in
``jobs``, over views named like the input tables (osm_nodes, osm_ways,
gps_pings, trip_requests, road_events, zones, depots).  Tests run both and
compare; the SQL is written independently of the Spark code, straight from
each job's definition.
"""

from __future__ import annotations

_K = "111195.0797"


def _len(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Network length formula in SQL."""
    dx = f"(({lon2}) - ({lon1})) * cos(radians((({lat1}) + ({lat2})) / 2.0))"
    dy = f"(({lat2}) - ({lat1}))"
    return f"({_K} * sqrt(({dx}) * ({dx}) + {dy} * {dy}))"


def _last_tag(key: str) -> str:
    return f"decode(list_filter(tags, lambda t: t.key = '{key}'::BLOB)[-1].value)"


_BASE = f"""
cur_nodes AS (
  SELECT id, latitude, longitude FROM osm_nodes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
),
cur_ways AS (
  SELECT id, tags, nodes FROM osm_ways
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
),
located AS (
  SELECT id, longitude AS lon, latitude AS lat FROM cur_nodes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
roads0 AS (
  SELECT id AS way_id, nodes,
         {_last_tag('highway')} AS highway,
         {_last_tag('maxspeed')} AS maxspeed,
         coalesce({_last_tag('oneway')} = 'yes', false)
           OR coalesce({_last_tag('junction')} = 'roundabout', false) AS oneway
  FROM cur_ways
  WHERE len(list_filter(tags, lambda t: t.key = 'highway'::BLOB)) > 0
),
roads AS (
  SELECT *,
         CASE WHEN maxspeed IS NULL THEN CAST(50 AS DOUBLE) / CAST(3.6 AS DOUBLE)
              WHEN regexp_full_match(trim(maxspeed), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN CAST(trim(maxspeed) AS DOUBLE) / CAST(3.6 AS DOUBLE) END AS speed_mps
  FROM roads0
),
flags AS (
  SELECT way_id, highway, maxspeed, speed_mps, oneway,
         (maxspeed IS NOT NULL AND speed_mps IS NULL) AS rejected
  FROM roads
),
refs AS (
  SELECT r.way_id, u.index AS idx, u.nodeId AS node_id
  FROM roads r, UNNEST(r.nodes) AS t(u)
),
wnc AS (
  SELECT f.way_id, f.idx, f.node_id, l.lon, l.lat
  FROM refs f JOIN located l ON f.node_id = l.id
),
segs AS (
  SELECT * FROM (
    SELECT way_id, idx AS from_idx, node_id AS from_node, lon AS from_lon, lat AS from_lat,
           lead(idx) OVER w AS to_idx, lead(node_id) OVER w AS to_node,
           lead(lon) OVER w AS to_lon, lead(lat) OVER w AS to_lat
    FROM wnc WINDOW w AS (PARTITION BY way_id ORDER BY idx, node_id)
  ) WHERE to_idx IS NOT NULL
),
lsegs AS (
  SELECT s.*, f.oneway, f.speed_mps, CAST(s.way_id * 131072 + 2 * s.from_idx AS BIGINT) AS forward_id
  FROM segs s JOIN flags f USING (way_id) WHERE NOT f.rejected
),
dlinks AS (
  SELECT forward_id AS id, way_id, false AS reverse, from_node AS tail, to_node AS head,
         from_lon AS tail_lon, from_lat AS tail_lat, to_lon AS head_lon, to_lat AS head_lat, speed_mps
  FROM lsegs
  UNION ALL
  SELECT forward_id + 1, way_id, true, to_node, from_node, to_lon, to_lat, from_lon, from_lat, speed_mps
  FROM lsegs WHERE NOT oneway
),
links AS (
  SELECT id, tail, head, {_len('tail_lon', 'tail_lat', 'head_lon', 'head_lat')} AS length,
         speed_mps AS speed, 1 AS drivingDirection, tail_lon, tail_lat, head_lon, head_lat
  FROM dlinks
),
net_nodes AS (
  SELECT id, lon, lat FROM located WHERE id IN (SELECT node_id FROM refs)
)
"""


def _with(body: str) -> str:
    return "WITH " + _BASE.strip() + "\n" + body.strip() + "\n"


OSM_NODES_SCAN = "SELECT id, latitude, longitude FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1"

ROAD_WAYS = _with("SELECT way_id, highway FROM flags")
WAY_SPEED = _with("SELECT way_id, maxspeed, speed_mps FROM flags")
WAY_ONEWAY = _with("SELECT way_id, oneway FROM flags")
REJECTED_WAYS = _with("SELECT way_id, maxspeed, 'maxspeed not numeric' AS reason FROM flags WHERE rejected")
WAY_NODES = _with("SELECT way_id, idx, node_id FROM refs")
WAY_NODE_COORDINATES = _with("SELECT way_id, idx, node_id, lon, lat FROM wnc")
WAY_SEGMENTS = _with(
    "SELECT way_id, from_idx, to_idx, from_node, to_node, from_lon, from_lat, to_lon, to_lat FROM segs"
)
LINK_IDS = _with(
    "SELECT way_id, from_idx AS idx, forward_id, CASE WHEN NOT oneway THEN forward_id + 1 END AS reverse_id FROM lsegs"
)
DIRECTED_LINKS = _with("SELECT id AS link_id, way_id, tail, head, reverse FROM dlinks")
OSM_TO_NETWORK = _with(
    "SELECT id, tail, head, length, speed, drivingDirection, "
    "[{'lon': tail_lon, 'lat': tail_lat}, {'lon': head_lon, 'lat': head_lat}] AS points FROM links"
)
NETWORK_NODES = _with("SELECT id, {'lon': lon, 'lat': lat} AS point FROM net_nodes")
LINK_LENGTH = _with("SELECT id, length FROM links")
LINK_COST = _with(
    "SELECT id, CASE WHEN isfinite(length) THEN length END AS cost FROM links"
)
LINK_DIRECTION = _with("SELECT id, drivingDirection, 'START2END' AS direction FROM links")
GRAPH_TRIPLETS = _with(
    "SELECT k.id, k.tail, k.head, a.lon AS tail_lon, a.lat AS tail_lat, b.lon AS head_lon, b.lat AS head_lat "
    "FROM links k LEFT JOIN net_nodes a ON a.id = k.tail LEFT JOIN net_nodes b ON b.id = k.head"
)
NETWORK_COUNTS = _with(
    "SELECT (SELECT count(*) FROM (SELECT id FROM net_nodes UNION SELECT tail FROM links UNION SELECT head FROM links)) AS vertices, "
    "(SELECT count(*) FROM links) AS edges"
)
CONVERSION_COUNTS = _with(
    "SELECT (SELECT count(*) FROM osm_nodes) AS input_nodes, (SELECT count(*) FROM osm_ways) AS input_ways, "
    "(SELECT count(*) FROM net_nodes) AS network_nodes, (SELECT count(*) FROM links) AS links, "
    "(SELECT count(*) FROM flags WHERE rejected) AS rejected_ways"
)
WAY_POLYLINES = _with(
    "SELECT way_id, list(node_id ORDER BY idx, node_id) AS node_ids, "
    "list({'lon': lon, 'lat': lat} ORDER BY idx, node_id) AS points FROM wnc GROUP BY way_id"
)
LINE_LENGTHS = _with(
    "SELECT way_id, coalesce(sum(CASE WHEN to_idx IS NOT NULL THEN "
    + _len("from_lon", "from_lat", "to_lon", "to_lat")
    + " END), 0.0) AS length_m FROM (SELECT w.way_id, s.to_idx, s.from_lon, s.from_lat, s.to_lon, s.to_lat "
    "FROM (SELECT DISTINCT way_id FROM wnc) w LEFT JOIN segs s USING (way_id)) GROUP BY way_id"
)
LINK_BEARINGS = _with(
    """
SELECT id,
  CASE WHEN tail_lon = head_lon AND tail_lat = head_lat THEN 0.0 ELSE
    (degrees(atan2((head_lon - tail_lon) * cos(radians((tail_lat + head_lat) / 2.0)), head_lat - tail_lat)) + 360.0) % 360.0 END AS equirectangular,
  CASE WHEN tail_lon = head_lon AND tail_lat = head_lat THEN 0.0 ELSE
    (degrees(atan2((head_lon - tail_lon) * cos(radians(tail_lat)), head_lat - tail_lat)) + 360.0) % 360.0 END AS start_latitude,
  CASE WHEN tail_lon = head_lon AND tail_lat = head_lat THEN 0.0 ELSE
    (degrees(atan2(sin(radians(head_lon - tail_lon)),
       cos(radians(tail_lat)) * tan(radians(head_lat)) - sin(radians(tail_lat)) * cos(radians(head_lon - tail_lon)))) + 360.0) % 360.0 END AS haversine
FROM links
"""
)
TURN_ANGLES = _with(
    """
SELECT a.id AS in_link, b.id AS out_link, a.head AS node_id,
  CASE WHEN (a.head_lon - a.tail_lon = 0 AND a.head_lat - a.tail_lat = 0)
         OR (b.head_lon - b.tail_lon = 0 AND b.head_lat - b.tail_lat = 0) THEN 0.0
  ELSE acos(greatest(-1.0, least(1.0,
    ((a.head_lon - a.tail_lon) * cos(radians(a.head_lat)) * (b.head_lon - b.tail_lon) * cos(radians(a.head_lat))
      + (a.head_lat - a.tail_lat) * (b.head_lat - b.tail_lat))
    / (sqrt(pow((a.head_lon - a.tail_lon) * cos(radians(a.head_lat)), 2) + pow(a.head_lat - a.tail_lat, 2))
       * sqrt(pow((b.head_lon - b.tail_lon) * cos(radians(a.head_lat)), 2) + pow(b.head_lat - b.tail_lat, 2))))))
  END AS angle
FROM links a JOIN links b ON a.head = b.tail AND a.id <> b.id
"""
)

PAIR_DISTANCES = """
WITH r AS (
  SELECT request_id, origin_lon AS l1, origin_lat AS p1, dest_lon AS l2, dest_lat AS p2
  FROM trip_requests
  WHERE origin_lon IS NOT NULL AND origin_lat IS NOT NULL AND dest_lon IS NOT NULL AND dest_lat IS NOT NULL
)
SELECT request_id,
  6371008.7714 * pi() / 180 * sqrt(pow((l2 - l1) * cos(radians((p1 + p2) / 2)), 2) + pow(p2 - p1, 2)) AS equirectangular,
  6371008.7714 * pi() / 180 * sqrt(pow((l2 - l1) * cos(radians(p1)), 2) + pow(p2 - p1, 2)) AS start_latitude,
  2 * 6371008.7714 * atan2(
    sqrt(pow(sin(radians(p2 - p1) / 2), 2) + cos(radians(p1)) * cos(radians(p2)) * pow(sin(radians(l2 - l1) / 2), 2)),
    sqrt(1 - (pow(sin(radians(p2 - p1) / 2), 2) + cos(radians(p1)) * cos(radians(p2)) * pow(sin(radians(l2 - l1) / 2), 2)))) AS haversine,
  6371008.7714 * acos(greatest(-1.0, least(1.0,
    sin(radians(p1)) * sin(radians(p2)) + cos(radians(p1)) * cos(radians(p2)) * cos(radians(l2 - l1))))) AS cosine_law
FROM r
"""

POINT_EXTENT = """
SELECT device_id,
  min(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END) AS min_x,
  min(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END) AS min_y,
  max(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END) AS max_x,
  max(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END) AS max_y
FROM gps_pings GROUP BY device_id
"""

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_BOUNDS = rf"^\s*({_NUM})\s*,\s*({_NUM})\s*,\s*({_NUM})\s*,\s*({_NUM})\s*$"

_ZONES = f"""
parsed AS (
  SELECT zone_id,
    CASE WHEN regexp_matches(bounds, '{_BOUNDS}') THEN CAST(regexp_extract(bounds, '{_BOUNDS}', 1) AS DOUBLE) END AS x0,
    CASE WHEN regexp_matches(bounds, '{_BOUNDS}') THEN CAST(regexp_extract(bounds, '{_BOUNDS}', 2) AS DOUBLE) END AS y0,
    CASE WHEN regexp_matches(bounds, '{_BOUNDS}') THEN CAST(regexp_extract(bounds, '{_BOUNDS}', 3) AS DOUBLE) END AS x1,
    CASE WHEN regexp_matches(bounds, '{_BOUNDS}') THEN CAST(regexp_extract(bounds, '{_BOUNDS}', 4) AS DOUBLE) END AS y1
  FROM zones
),
regions AS (
  SELECT zone_id, coalesce(x0 <= x1 AND y0 <= y1, false) AS valid, x0, y0, x1, y1 FROM parsed
)
"""

LOAD_REGIONS = (
    "WITH "
    + _ZONES.strip()
    + """
SELECT zone_id, valid,
  CASE WHEN valid THEN x0 END AS min_x, CASE WHEN valid THEN y0 END AS min_y,
  CASE WHEN valid THEN x1 END AS max_x, CASE WHEN valid THEN y1 END AS max_y,
  CASE WHEN valid THEN x1 - x0 END AS width, CASE WHEN valid THEN y1 - y0 END AS height,
  CASE WHEN valid THEN 'POLYGON ((' || x0 || ' ' || y0 || ', ' || x1 || ' ' || y0 || ', ' || x1 || ' ' || y1
    || ', ' || x0 || ' ' || y1 || ', ' || x0 || ' ' || y0 || '))' END AS polygon_wkt
FROM regions
"""
)

GROW_REGIONS = (
    "WITH "
    + _ZONES.strip()
    + f""",
g AS (
  SELECT zone_id,
    x0 - 100.0 / ({_K} * cos(radians((y0 + y1) / 2.0))) AS a, y0 - 100.0 / {_K} AS b,
    x1 + 100.0 / ({_K} * cos(radians((y0 + y1) / 2.0))) AS c, y1 + 100.0 / {_K} AS d
  FROM regions WHERE valid
)
SELECT zone_id, a AS min_x, b AS min_y, c AS max_x, d AS max_y FROM g
"""
)

_PINGS_IN_ZONES = (
    "WITH "
    + _ZONES.strip()
    + """,
p AS (SELECT DISTINCT ping_id, lon, lat FROM gps_pings WHERE lon IS NOT NULL AND lat IS NOT NULL),
hits AS (
  SELECT p.ping_id, r.zone_id FROM p JOIN regions r
  ON r.valid AND p.lon BETWEEN r.x0 AND r.x1 AND p.lat BETWEEN r.y0 AND r.y1
)
"""
)

POINTS_IN_REGIONS = _PINGS_IN_ZONES + "SELECT ping_id, zone_id FROM hits\n"

ZONE_PING_COUNTS = (
    _PINGS_IN_ZONES
    + """
, dev AS (SELECT DISTINCT ping_id, device_id FROM gps_pings)
SELECT r.zone_id, count(DISTINCT h.ping_id) AS pings, count(DISTINCT d.device_id) AS devices
FROM regions r LEFT JOIN hits h ON h.zone_id = r.zone_id LEFT JOIN dev d ON d.ping_id = h.ping_id
WHERE r.valid GROUP BY r.zone_id
"""
)

TRIP_LENGTHS = f"""
WITH u AS (SELECT DISTINCT * FROM gps_pings WHERE trip_id IS NOT NULL),
loc AS (
  SELECT trip_id, ping_id, lon, lat,
    lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
  FROM u WHERE lon IS NOT NULL AND lat IS NOT NULL
  WINDOW w AS (PARTITION BY trip_id ORDER BY recorded_at, ping_id)
),
len AS (
  SELECT trip_id, sum(CASE WHEN plon IS NOT NULL THEN {_len('plon', 'plat', 'lon', 'lat')} END) AS length_m
  FROM loc GROUP BY trip_id
)
SELECT c.trip_id, c.pings, c.located, coalesce(len.length_m, 0.0) AS length_m, c.first_at, c.last_at
FROM (
  SELECT trip_id, count(DISTINCT ping_id) AS pings,
    count(DISTINCT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN ping_id END) AS located,
    min(recorded_at) AS first_at, max(recorded_at) AS last_at
  FROM u GROUP BY trip_id
) c LEFT JOIN len USING (trip_id)
"""

OFFSET_POINTS = """
WITH d AS (
  SELECT depot_id, radians(lat) AS p, lon AS l, 1000.0 / 6378137.0 AS e, radians(45.5) AS b
  FROM depots WHERE lon IS NOT NULL AND lat IS NOT NULL
)
SELECT depot_id,
  180.0 - ((180.0 - (l + degrees(atan2(sin(e) * sin(b), cos(p) * cos(e) - sin(p) * sin(e) * cos(b))))) % 360.0 + 360.0) % 360.0 AS lon,
  degrees(asin(sin(p) * cos(e) + cos(p) * sin(e) * cos(b))) AS lat
FROM d
"""

GEOMETRY_EXTENT = _with(
    "SELECT f.highway, min(w.lon) AS min_x, min(w.lat) AS min_y, max(w.lon) AS max_x, max(w.lat) AS max_y "
    "FROM flags f LEFT JOIN wnc w USING (way_id) GROUP BY f.highway"
)
