"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A lookup is shipped to every executor only within both limits.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """An upper estimate of one row's size: UTF-8 bytes of strings, 8 bytes per other value."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType)
        else F.lit(8)
        for f in df.schema.fields
    ]
    return sum(sizes[1:], sizes[0]) + F.lit(16) if sizes else F.lit(16)


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``lookup`` for broadcast when its measured rows and bytes are within the limits.

    Both are measured in one aggregation, not estimated.  A larger lookup is
    left to a shuffled join, so the plan stays valid whatever it grows to.
    """
    rows, size = lookup.agg(F.count(F.lit(1)), F.sum(_row_bytes(lookup).cast("bigint"))).first()
    if rows <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(lookup)
    return lookup
