"""Geodesy as Spark Column expressions.

All inputs are WGS84 degrees (longitude, latitude) and every result is a plain
Column, so the math stays inside whole-stage code generation.  Nothing here
wraps a Python function.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth model constants: equatorial radius (m), flattening, the mean radius
# (2a + b) / 3 and metres per degree of arc on that mean radius.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1.0 / 298.257223563
MEAN_RADIUS = 6371008.7714
METRES_PER_DEGREE = 111195.0797
# The same figure at full precision, R * pi / 180, used where a method is
# stated directly on the mean radius.
METRES_PER_DEGREE_EXACT = MEAN_RADIUS * math.pi / 180.0

DISTANCE_METHODS = ("equirectangular", "start_latitude", "haversine", "cosine_law")
BEARING_METHODS = ("equirectangular", "start_latitude", "haversine")


def _c(x) -> Column:
    """Column as is, a string as a column name, anything else as a literal."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def cos_deg(x) -> Column:
    return F.cos(F.radians(_c(x)))


def planar_metres(lon1, lat1, lon2, lat2, k: float = METRES_PER_DEGREE) -> Column:
    """Equirectangular distance in metres, longitude scaled by the cosine of the
    mean latitude.  This is the network's length formula."""
    lon1, lat1, lon2, lat2 = map(_c, (lon1, lat1, lon2, lat2))
    dx = (lon2 - lon1) * cos_deg((lat1 + lat2) / 2.0)
    dy = lat2 - lat1
    return F.lit(k) * F.sqrt(dx * dx + dy * dy)


def distance(lon1, lat1, lon2, lat2, method: str = "equirectangular") -> Column:
    """Metres between two points by one of ``DISTANCE_METHODS``."""
    lon1, lat1, lon2, lat2 = map(_c, (lon1, lat1, lon2, lat2))
    if method == "equirectangular":
        return planar_metres(lon1, lat1, lon2, lat2, METRES_PER_DEGREE_EXACT)
    if method == "start_latitude":
        dx = (lon2 - lon1) * cos_deg(lat1)
        dy = lat2 - lat1
        return F.lit(METRES_PER_DEGREE_EXACT) * F.sqrt(dx * dx + dy * dy)
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2 - lon1)
    if method == "haversine":
        dp = F.radians(lat2 - lat1)
        h = F.pow(F.sin(dp / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2.0), 2)
        return F.lit(2.0 * MEAN_RADIUS) * F.atan2(F.sqrt(h), F.sqrt(1.0 - h))
    if method == "cosine_law":
        x = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl)
        return F.lit(MEAN_RADIUS) * F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), x)))
    raise ValueError(f"unknown distance method {method!r}; expected one of {DISTANCE_METHODS}")


def compass(degrees_col: Column) -> Column:
    """Reduce an angle in degrees into [0, 360)."""
    m = F.pmod(degrees_col, F.lit(360.0))
    return F.when(m >= 360.0, F.lit(0.0)).otherwise(m) + F.lit(0.0)


def bearing(lon1, lat1, lon2, lat2, method: str = "equirectangular") -> Column:
    """Compass heading in degrees from point 1 to point 2 by one of
    ``BEARING_METHODS``; 0 when the points coincide."""
    lon1, lat1, lon2, lat2 = map(_c, (lon1, lat1, lon2, lat2))
    same = (lon1 == lon2) & (lat1 == lat2)
    if method == "equirectangular":
        raw = F.atan2((lon2 - lon1) * cos_deg((lat1 + lat2) / 2.0), lat2 - lat1)
    elif method == "start_latitude":
        raw = F.atan2((lon2 - lon1) * cos_deg(lat1), lat2 - lat1)
    elif method == "haversine":
        p1, p2 = F.radians(lat1), F.radians(lat2)
        dl = F.radians(lon2 - lon1)
        raw = F.atan2(F.sin(dl), F.cos(p1) * F.tan(p2) - F.sin(p1) * F.cos(dl))
    else:
        raise ValueError(f"unknown bearing method {method!r}; expected one of {BEARING_METHODS}")
    return F.when(same, F.lit(0.0)).otherwise(compass(F.degrees(raw)))


def wrap_longitude(lon: Column) -> Column:
    """Wrap a longitude into (-180, 180]."""
    return F.lit(180.0) - F.pmod(F.lit(180.0) - lon, F.lit(360.0))


def offset_point(lon, lat, bearing_deg, metres) -> Column:
    """Destination point on a sphere of the equatorial radius, reached from
    (lon, lat) by travelling ``metres`` at ``bearing_deg``.  Returns
    ``struct<lon:double, lat:double>``."""
    lon, lat, b, d = map(_c, (lon, lat, bearing_deg, metres))
    p = F.radians(lat)
    br = F.radians(b)
    e = d / F.lit(EQUATORIAL_RADIUS)
    lat2 = F.asin(F.sin(p) * F.cos(e) + F.cos(p) * F.sin(e) * F.cos(br))
    dl = F.atan2(F.sin(e) * F.sin(br), F.cos(p) * F.cos(e) - F.sin(p) * F.sin(e) * F.cos(br))
    lon2 = wrap_longitude(lon + F.degrees(dl))
    return F.struct(lon2.alias("lon"), F.degrees(lat2).alias("lat"))


def point(lon, lat) -> Column:
    """A ``struct<lon:double, lat:double>`` point."""
    return F.struct(_c(lon).cast("double").alias("lon"), _c(lat).cast("double").alias("lat"))


def segment_foot(plon, plat, alon, alat, blon, blat, c) -> Column:
    """Closest point of segment AB to P in a plane where longitudes are scaled
    by ``c``.  Returns ``struct<t, dist>``: t in [0, 1] along AB (0 when A = B)
    and the planar distance in scaled degrees."""
    plon, plat, alon, alat, blon, blat, c = map(_c, (plon, plat, alon, alat, blon, blat, c))
    abx = (blon - alon) * c
    aby = blat - alat
    apx = (plon - alon) * c
    apy = plat - alat
    ab2 = abx * abx + aby * aby
    t = F.when(ab2 == 0.0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (apx * abx + apy * aby) / ab2))
    )
    dx = apx - t * abx
    dy = apy - t * aby
    return F.struct(t.alias("t"), F.sqrt(dx * dx + dy * dy).alias("dist"))
