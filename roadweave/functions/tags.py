"""OSM tag lists as Column expressions.

Tags arrive as ``array<struct<key:binary, value:binary>>``.  Keys are matched on
their raw bytes, values are decoded as UTF-8 with invalid bytes replaced by
U+FFFD, and a key that repeats keeps its last value in list order.  All of it is
per-row array work, so no shuffle is needed to resolve tags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(c: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def tag_bytes(key: str) -> Column:
    return F.lit(bytearray(key.encode("utf-8")))


def has_tag(tags: Column, key: str) -> Column:
    """True when the tag list holds ``key`` (any value)."""
    kb = tag_bytes(key)
    return F.exists(tags, lambda t: t["key"] == kb)


def last_tag(tags: Column, key: str) -> Column:
    """Decoded value of the last ``key`` entry in list order, or null."""
    kb = tag_bytes(key)
    hit = F.try_element_at(F.filter(tags, lambda t: t["key"] == kb), F.lit(-1))
    return decode_utf8(hit["value"])


def decoded_tags(tags: Column) -> Column:
    """``array<struct<key:string, value:string>>`` with one entry per decoded key,
    keeping the last value of a repeated key, in list order of those last entries."""
    dec = F.transform(
        tags, lambda t: F.struct(decode_utf8(t["key"]).alias("key"), decode_utf8(t["value"]).alias("value"))
    )
    # keep entry i only when no later entry carries the same decoded key
    return F.filter(
        dec,
        lambda t, i: ~F.exists(
            F.slice(dec, i + 2, F.greatest(F.size(dec) - i - 1, F.lit(0))),
            lambda u: u["key"] == t["key"],
        ),
    )


DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def kmh_to_mps(maxspeed: Column, default_kmh: float = 50.0) -> Column:
    """Speed in m/s from a maxspeed text: absent means ``default_kmh``; the text,
    surrounding spaces ignored, must be a plain decimal number of km/h, else null."""
    s = F.trim(maxspeed)
    num = F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))
    return F.when(maxspeed.isNull(), F.lit(default_kmh / 3.6)).otherwise(num / F.lit(3.6))
