"""Whole-file questions: line positions, repeated deliveries, repeated records.

A delivered file may be sent again under another name, possibly with other
line endings.  Two files are copies when they have the same number of
lines and the same text (trailing CR removed) at every position.  Files
are first told apart by prints that ignore the order of lines, which combine
map-side.  Only files that share one are numbered, compared by order-sensitive
fingerprints and verified line by line, so the answer is exact and no file is
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import strip_cr
from tarmac.sources.flight_lines import RECORD, line_kinds

# Lines are numbered in slices of this many bytes of their file, so a very
# large file is numbered by many tasks.
ORDINAL_SLICE_BYTES = 8 << 20


def line_ordinals(lines: DataFrame, slice_bytes: int = ORDINAL_SLICE_BYTES) -> DataFrame:
    """Add ``ordinal``: the 1-based position of each line in its file, by byte offset.

    A two-level numbering: lines are ranked within byte slices of their
    file, and each slice starts after the line counts of the slices before
    it.  The window over whole files only sees one row per slice.
    """
    sliced = lines.withColumn("_slice", F.floor(F.col("byte_offset") / slice_bytes).cast("bigint"))
    sizes = sliced.groupBy("src_file", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("src_file").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("src_file", "_slice",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("src_file", "_slice").orderBy("byte_offset")
    ranked = sliced.withColumn("_rank", F.row_number().over(within))
    return (
        ranked.join(starts, ["src_file", "_slice"])
        .withColumn("ordinal", (F.col("_start") + F.col("_rank")).cast("bigint"))
        .drop("_slice", "_rank", "_start")
    )


def file_fingerprints(numbered: DataFrame) -> DataFrame:
    """Per file: landing time, line count and three hashes of (position, text)."""
    text = strip_cr(F.col("line"))
    return numbered.groupBy("src_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64(F.col("ordinal"), text)).alias("_x"),
        F.sum(F.hash(text, F.col("ordinal")).cast("bigint")).alias("_s"),
        F.sum(F.pmod(F.xxhash64(F.lit("tarmac"), text, F.col("ordinal")),
                     F.lit(2147483647))).alias("_p"),
    )


def files_of_equal_lines(lines: DataFrame) -> DataFrame:
    """The ``src_file`` of every file that may hold the same lines as another, in whatever order."""
    text = strip_cr(F.col("line"))
    prints = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64(text)).alias("_x"),
        F.sum(F.hash(text).cast("bigint")).alias("_s"),
    )
    key = ["_n", "_x", "_s"]
    shared = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("_files")).filter("_files > 1")
    return prints.join(shared, key, "left_semi").select("src_file")


def file_copies(lines: DataFrame, verify: bool = True) -> DataFrame:
    """Files whose content repeats an earlier-loaded file.

    The original is the earliest copy by ``loaded_at``, then by the smaller
    ``src_file``.  Columns: ``src_file, loaded_at, original_file,
    original_loaded_at, lines``.
    """
    lines = lines.select("src_file", "byte_offset", "loaded_at", "line")
    numbered = line_ordinals(lines.join(files_of_equal_lines(lines), "src_file", "left_semi"))
    prints = file_fingerprints(numbered)
    key = ["lines", "_x", "_s", "_p"]
    first = prints.groupBy(*key).agg(F.min(F.struct("loaded_at", "src_file")).alias("_orig"))
    copies = (
        prints.join(first, key)
        .filter(F.col("_orig.src_file") != F.col("src_file"))
        .select("src_file", "loaded_at",
                F.col("_orig.src_file").alias("original_file"),
                F.col("_orig.loaded_at").alias("original_loaded_at"),
                "lines")
    )
    if not verify:
        return copies
    texts = numbered.select("src_file", "ordinal", strip_cr(F.col("line")).alias("_t"))
    pairs = copies.select("src_file", "original_file")
    mine = texts.join(pairs, "src_file")
    theirs = texts.select(F.col("src_file").alias("original_file"), "ordinal",
                          F.col("_t").alias("_o"))
    bad = (
        mine.join(theirs, ["original_file", "ordinal"], "left")
        .filter(F.col("_o").isNull() | (F.col("_o") != F.col("_t")))
        .select("src_file").distinct()
    )
    return copies.join(bad, "src_file", "left_anti")


def deduplicated_records(lines: DataFrame, min_fields: int = 24) -> DataFrame:
    """Each distinct record line once, from its earliest delivery, with its number of copies.

    Lines compare after the trailing CR is removed.  The earliest occurrence
    is the one with the earliest ``loaded_at``, then smallest ``src_file``,
    then smallest ``byte_offset``.  Repeats are combined map-side, so a
    line repeated many times costs one row per task before the shuffle.
    """
    records = line_kinds(lines, min_fields).filter(F.col("kind") == RECORD)
    firsts = records.groupBy("text").agg(
        F.min(F.struct("loaded_at", "src_file", "byte_offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return firsts.select(
        F.col("_first.src_file").alias("src_file"),
        F.col("_first.byte_offset").alias("byte_offset"),
        F.col("_first.loaded_at").alias("loaded_at"),
        F.col("text").alias("line"),
        "copies",
    )
