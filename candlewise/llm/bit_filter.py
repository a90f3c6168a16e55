"""A filter of fixed size for values, which spares most rows a shuffle whatever their number."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places for values; one bit each, 16 MB in all.
BITS = 1 << 27
_PART = 32768


def place(*columns: str | Column) -> Column:
    """The place of a value in the filter. Different values may share one."""
    return F.pmod(F.xxhash64(*columns), F.lit(BITS))


def read_filter(places: DataFrame) -> np.ndarray:
    """The filter that marks all ``places`` (place)."""
    maps = (places.groupBy(F.expr(f"place div {_PART}").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("place") % _PART).alias("bits")).collect())
    marks = np.zeros((BITS // _PART, _PART // 8), np.uint8)
    for part, bits in maps:
        marks[part] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def is_marked(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (marks[places >> 3] >> (places & 7) & 1).astype(bool)
