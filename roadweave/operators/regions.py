"""Region boxes given as ``minX,minY,maxX,maxY`` text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geo

# One decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
BOUNDS_PATTERN = rf"^\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*$"


def _fmt(c):
    return c.cast("string")


def load_regions(zones: DataFrame, id_col: str = "zone_id", text_col: str = "bounds") -> DataFrame:
    """Parse each box, flag bad rows and add width, height and the outline.

    A row is valid when its text is exactly four comma-separated numbers with
    min <= max on both axes.  Invalid rows keep their id with ``valid`` false
    and nulls elsewhere."""
    t = F.col(text_col)
    m = t.rlike(BOUNDS_PATTERN)
    nums = [F.when(m, F.regexp_extract(t, BOUNDS_PATTERN, i).cast("double")) for i in range(1, 5)]
    parsed = zones.select(
        F.col(id_col), nums[0].alias("min_x"), nums[1].alias("min_y"), nums[2].alias("max_x"), nums[3].alias("max_y")
    )
    valid = (
        F.col("min_x").isNotNull()
        & (F.col("min_x") <= F.col("max_x"))
        & (F.col("min_y") <= F.col("max_y"))
    )
    v = F.coalesce(valid, F.lit(False))

    def keep(c):
        return F.when(v, c)

    x0, y0, x1, y1 = F.col("min_x"), F.col("min_y"), F.col("max_x"), F.col("max_y")
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    wkt = F.concat(
        F.lit("POLYGON (("),
        F.concat_ws(", ", *[F.concat_ws(" ", _fmt(a), _fmt(b)) for a, b in ring]),
        F.lit("))"),
    )
    return parsed.select(
        F.col(id_col),
        v.alias("valid"),
        keep(x0).alias("min_x"),
        keep(y0).alias("min_y"),
        keep(x1).alias("max_x"),
        keep(y1).alias("max_y"),
        keep(x1 - x0).alias("width"),
        keep(y1 - y0).alias("height"),
        keep(wkt).alias("polygon_wkt"),
    )


def grow_regions(regions: DataFrame, d: float, id_col: str = "zone_id") -> DataFrame:
    """Widen (or, for negative ``d``, shrink) every valid box by ``d`` metres on
    all sides; a box shrunk past itself gets null bounds."""
    k = geo.METRES_PER_DEGREE
    c = geo.cos_deg((F.col("min_y") + F.col("max_y")) / 2.0)
    dy = F.lit(float(d) / k)
    dx = F.lit(float(d)) / (F.lit(k) * c)
    g = regions.where(F.col("valid")).select(
        id_col,
        (F.col("min_x") - dx).alias("min_x"),
        (F.col("min_y") - dy).alias("min_y"),
        (F.col("max_x") + dx).alias("max_x"),
        (F.col("max_y") + dy).alias("max_y"),
    )
    ok = (F.col("min_x") <= F.col("max_x")) & (F.col("min_y") <= F.col("max_y"))
    return g.select(id_col, *[F.when(ok, F.col(n)).alias(n) for n in ("min_x", "min_y", "max_x", "max_y")])
