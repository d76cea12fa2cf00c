"""A filter of fixed size for sets of keys that may be large.

All tasks get the same bits, however many keys there are.  A key that was put in
always passes; another passes by chance, more often the fuller the filter is,
so what passes must be joined or compared exactly afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB.
BITS = 1 << 27


def broadcast_keys(keys: DataFrame, key: str) -> Broadcast:
    """Send the filter of a column of 64-bit hashes to all tasks."""
    place = F.col(key).bitwiseAND(F.lit(BITS - 1))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
    words = words.agg(F.bit_or(bit).alias("bits")).toArrow()  # at most BITS / 64 rows
    bits = np.zeros(BITS // 64, dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the filter lets through."""
    place = hashes & (BITS - 1)
    return ((bits[place >> 6] >> (place & 63)) & 1).astype(bool)


def may_be_in(keys: DataFrame, key: str, hashes: Column) -> Column:
    """Whether a column of hashes passes the filter of ``key``."""
    bits = broadcast_keys(keys, key)

    @F.pandas_udf("boolean")
    def check(values: pd.Series) -> pd.Series:
        return pd.Series(passes(bits.value, values.to_numpy()))

    return check(hashes)
