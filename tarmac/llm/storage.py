"""Row positions over a whole table, names for helper columns, and the memory of Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import stored

# monotonically_increasing_id() keeps the partition above these bits and the row's place below.
_PLACE_BITS = 33
PLACES = (1 << _PLACE_BITS) - 1


def releasing(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``function`` for ``mapInArrow``, giving memory that Arrow no longer uses back to the system after each task.

    Python workers outlive their tasks, so what they keep is missing in every later job.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
    return run


def free_prefix(df: DataFrame) -> str:
    """A beginning for the names of helper columns that no column of ``df`` has."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def placed(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """Range-partition and sort by ``order``, store the result, and number it.

    Adds ``part`` (a partition of consecutive rows) and ``place`` (the row's
    position in it, from 0).
    """
    at = F.monotonically_increasing_id()
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", at)
    return stored(rows, name).withColumns({
        "part": F.shiftright("place", _PLACE_BITS),
        "place": F.col("place").bitwiseAND(F.lit(PLACES)),
    })


def part_starts(df: DataFrame, amount: Column) -> DataFrame:
    """Per ``part``, the sum of ``amount`` over all earlier parts, as ``before``, and over all, as ``total``.

    The window runs over one row per partition, never over the data.
    """
    sums = df.groupBy("part").agg(F.sum(amount).alias("amount"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return sums.select(
        "part",
        F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before"),
        F.sum("amount").over(everything).alias("total"),
    )
