"""Shard a table along a Hilbert curve through its metadata, so that filters on any of it skip files."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.storage import PLACES, free_prefix, part_starts, placed
from tarmac.session import work_folder

BITS = 4
# Bytes of text that one task writes, and the most tasks; beyond them, each writes more.
SLICE_BYTES, MAX_SLICES = 1 << 25, 1 << 16


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of grid cells on the Hilbert curve: one row per cell, one column of ``bits``-bit numbers per dimension.

    The curve visits neighbouring cells one after the other.  The coordinates
    are turned into the curve's orientation from the coarsest bit down, then
    Gray-coded, and their bits are interleaved.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(axes)):
            flip = (axes[i] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axes[i]) & below)
            axes[i] ^= swap
            axes[0] ^= np.where(flip, below, swap)
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    return index


def _cuts(df: DataFrame, name: str, ranges: int) -> list:
    """The values at which ``ranges`` ranges of about equal row counts end, without the last.

    Whole strings count, each distinct one weighted by its rows, so that a long
    common beginning does not hide what follows.
    """
    shares = [i / ranges for i in range(1, ranges)]
    if not isinstance(df.schema[name].dataType, T.StringType):
        return df.agg(F.percentile_approx(F.col(name).cast("double"), shares)).first()[0] or []
    values = df.select(F.col(name).alias("value")).where("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    ordered = placed(values, ["value"], "values")
    inside = F.sum("rows").over(Window.partitionBy("part").orderBy("place"))
    summed = ordered.join(F.broadcast(part_starts(ordered, F.col("rows"))), "part").withColumn("upto", F.col("before") + inside)
    ends = summed.agg(*(F.min(F.when(F.col("upto") >= share * F.col("total"), F.col("value"))) for share in shares)).first()
    return [end for end in ends if end is not None]


def on_curve(df: DataFrame, dimensions: tuple[str, ...], name: str = "curve", bits: int = BITS) -> DataFrame:
    """Add each row's place on the Hilbert curve through ``dimensions``.

    Each dimension is cut into ``2 ** bits`` ranges of about equal row counts,
    found over all rows; a null lies in the first.
    """
    @F.pandas_udf("bigint")
    def curve(cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(cells.to_list()), bits) if len(cells) else [], dtype="int64")

    cell = F.array(*(sum((F.coalesce(F.col(d) > cut, F.lit(False)).cast("int") for cut in _cuts(df, d, 1 << bits)), F.lit(0))
                     for d in dimensions))
    return df.withColumn(name, curve(cell))


def write_shards(docs: DataFrame, folder: str, shards: int = 24, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"),
                 id_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard") -> None:
    """Write whole rows in the curve's order to a new folder, cut into ``shards`` runs whose row counts differ by one at most.

    Each shard is a folder ``shard=N`` of Parquet files (``shard_col=N``), and the
    files' order by name is that of their rows.  Rows at one place of the curve
    follow by text hash, so equal texts stay together, then by id.  With fewer
    rows than shards some shards are empty.

    Ids and hashes are sorted first.  They give the first row of every slice of
    about equal bytes, so that the texts are shuffled once, to one task per
    slice.  There are at most ``MAX_SLICES``, whose starts go to every task.
    """
    p = free_prefix(docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = [p + "curve", p + "hash", p + "id"]
    rows = on_curve(docs, dimensions, p + "curve").withColumns({p + "hash": F.xxhash64(text), p + "id": F.col(id_col)})
    sizes = rows.select(*(F.col(c).alias(c.removeprefix(p)) for c in order), (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"))
    keys = placed(sizes, ["curve", "hash", "id"], "curve")
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    summed = keys.join(F.broadcast(part_starts(keys, F.col("size"))), "part").withColumn(
        "at", F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    slice_bytes = F.greatest(F.lit(SLICE_BYTES), F.ceil(F.col("total") / MAX_SLICES))
    firsts = summed.groupBy(F.floor(F.col("at") / slice_bytes).alias("slice")).agg(F.min(F.struct("curve", "hash", "id")).alias("first"))
    starts = sorted((r["first"].curve, r["first"].hash, r["first"].id is not None, r["first"].id) for r in firsts.collect())[1:]

    @F.arrow_udf("int")
    def slice_of(curves: pa.Array, hashes: pa.Array, names: pa.Array) -> pa.Array:
        found = zip(curves.to_pylist(), hashes.to_pylist(), names.to_pylist(), strict=True)
        return pa.array([bisect_right(starts, (c, h, n is not None, n)) for c, h, n in found], pa.int32())

    # Rows that equal the first of a slice all go there, so its rank is counted anew.
    before = part_starts(keys.select(slice_of("curve", "hash", "id").alias("part")), F.lit(1)).select(
        F.col("part").alias(p + "part"), F.col("before").alias(p + "before"), F.col("total").alias(p + "total"))
    ordered = rows.withColumn(p + "part", slice_of(*order)).repartitionById(len(starts) + 1, p + "part").sortWithinPartitions(
        *order).withColumn(p + "place", F.monotonically_increasing_id().bitwiseAND(F.lit(PLACES)))
    # Row r of n lies in shard r * shards / n, rounded down.
    (ordered.join(F.broadcast(before), p + "part").withColumn(p + "rank", F.col(p + "before") + F.col(p + "place"))
     .withColumn(p + "shard", F.expr(f"{p}rank * {shards} div {p}total").cast("int")).sortWithinPartitions(p + "shard", p + "rank")
     .select(*docs.columns, F.col(p + "shard").alias(shard_col)).write.partitionBy(shard_col).parquet(folder))


def read_shards(spark: SparkSession, folder: str, schema: T.StructType, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """The rows of :func:`write_shards`, whose input had ``schema``, with their shard from 0 and their gapless position in it."""
    rows = spark.read.schema(T.StructType([*schema, T.StructField(shard_col, T.IntegerType())])).parquet(folder)
    p = free_prefix(rows)
    rows = rows.select("*", F.col("_metadata.file_name").alias(p + "file"), F.col("_metadata.row_index").alias(p + "row"))
    # Names grow longer when the numbers in them do.
    earlier = Window.partitionBy("shard").orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(F.col(shard_col).alias("shard"), F.col(p + "file").alias("file")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("shard").alias(p + "of"), F.col("file").alias(p + "name"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(p + "before"))
    return rows.join(F.broadcast(files), (F.col(shard_col) == F.col(p + "of")) & (F.col(p + "file") == F.col(p + "name"))).select(
        *schema.names, shard_col, (F.col(p + "before") + F.col(p + "row")).alias(slot_col))


def curve_shards(docs: DataFrame, shards: int = 24, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"),
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as shards to a new folder on shared storage and index them from there; see :func:`write_shards`.

    Returns per row: ``id_col``, ``size`` (UTF-8 bytes of the text and 8 more),
    ``text_crc32``, ``law`` (``rows``), ``shard`` and ``slot``.  Null texts count
    as empty.
    """
    folder, prefix = work_folder(docs.sparkSession, "shards"), free_prefix(docs)
    shard_col, slot_col = prefix + "shard", prefix + "slot"
    write_shards(docs, folder, shards, dimensions, id_col, text_col, shard_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return read_shards(docs.sparkSession, folder, docs.schema, shard_col, slot_col).select(
        id_col, (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col(shard_col).alias("shard"), F.col(slot_col).alias("slot"))
