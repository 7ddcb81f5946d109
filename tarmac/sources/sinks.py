"""Text sinks.  Every writer fails when its output folder already exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _write_text(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").text(path)


def delimited_line(df: DataFrame, columns: Sequence[str], sep: str = ",",
                   quoted: Sequence[str] = ()) -> Column:
    """Join columns into one line: nulls print 'NA', ``quoted`` columns get double quotes.

    Nothing is escaped, like the files the jobs read.
    """
    parts = []
    for name in columns:
        value = F.coalesce(F.col(name).cast("string"), F.lit("NA"))
        if name in quoted:
            value = F.concat(F.lit('"'), value, F.lit('"'))
        parts.append(value)
    return F.concat_ws(sep, *parts)


def write_records(df: DataFrame, path: str, sep: str = ",", quoted: Sequence[str] = ()) -> None:
    """Write delimited lines with no header, in no set order."""
    _write_text(df.select(delimited_line(df, df.columns, sep, quoted).alias("value")), path)


def shard_of(key: Column | str, shards: int) -> Column:
    """A stable shard number in ``0 .. shards-1`` for a key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def sorted_shards(df: DataFrame, key: str, shards: int = 1) -> DataFrame:
    """Spread rows over ``shards`` partitions, each in ascending key order.

    Every key lands in exactly one partition (its hashed shard), so each
    written file holds whole keys.  Strings sort by UTF-8 bytes, integers by
    value.  One shard gives a total order.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    with_shard = df.withColumn("_shard", shard_of(key, shards))
    return (
        with_shard.repartitionById(shards, F.col("_shard"))
        .sortWithinPartitions(key)
        .drop("_shard")
    )


def write_counts(counts: DataFrame, path: str, key: str, value: str = "n", shards: int = 1) -> None:
    """Write ``key<TAB>count`` lines in ``shards`` files, each sorted by key."""
    ordered = sorted_shards(counts, key, shards)
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    _write_text(ordered.select(line.alias("value")), path)


def read_counts(spark: SparkSession, path: str, key: str, value: str = "n") -> DataFrame:
    """Read the files of :func:`write_counts`: the key as text, its count, and ``shard``, the number of its file."""
    rows = spark.read.option("lineSep", "\n").text(path).select("value", "_metadata.file_name")
    count = F.substring_index("value", "\t", -1)
    return rows.select(
        F.substring(F.col("value"), F.lit(1), F.length("value") - F.length(count) - 1).alias(key),
        count.cast("bigint").alias(value),
        F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("int").alias("shard"))


def write_pairs(counts: DataFrame, path: str, key: str, value: str = "n") -> None:
    """Write ``(key,count)`` lines in no set order."""
    line = F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","),
                    F.col(value).cast("string"), F.lit(")"))
    _write_text(counts.select(line.alias("value")), path)


def read_pairs(spark: SparkSession, path: str, key: str, value: str = "n") -> DataFrame:
    """Read the files of :func:`write_pairs`: the key as text, and its count."""
    rows = spark.read.option("lineSep", "\n").text(path)
    count = F.substring_index("value", ",", -1)
    return rows.select(
        F.substring(F.col("value"), F.lit(2), F.length("value") - F.length(count) - 2).alias(key),
        F.rtrim(count, F.lit(")")).cast("bigint").alias(value))


def write_ranges(report: DataFrame, path: str, range_col: str, order_col: str,
                 line_col: str = "line") -> None:
    """Write one folder per value of ``range_col`` (``range_col=N``), lines in ``order_col`` order.

    Reports are small (one row per month or carrier), so each range is
    written by one task and its file is totally ordered.
    """
    ordered = report.repartition(F.col(range_col)).sortWithinPartitions(range_col, order_col)
    (ordered.select(range_col, F.col(line_col).alias("value"))
     .write.mode("errorifexists").partitionBy(range_col).text(path))


def read_ranges(spark: SparkSession, path: str, range_col: str) -> DataFrame:
    """Read the folders of :func:`write_ranges`: the number of each line's range, and ``line``."""
    rows = spark.read.schema(f"value string, {range_col} int").option("lineSep", "\n").text(path)
    return rows.select(range_col, F.col("value").alias("line"))
