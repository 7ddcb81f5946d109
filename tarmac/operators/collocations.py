"""Neighbouring words that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import strip_cr
from tarmac.operators.files import ORDINAL_SLICE_BYTES
from tarmac.operators.text import word_array
from tarmac.session import checkpoint_root


def neighbouring_words(lines: DataFrame, slice_bytes: int = ORDINAL_SLICE_BYTES) -> DataFrame:
    """One ``first_word, second_word`` row for every two successive words of a file.

    Words follow each other across line ends, but not across a line without
    words.  Pairs inside a line need no shuffle.  For the others, only the outer
    words of each line are sorted, in byte slices of their file, and the
    slices are then joined up by their own outer words, so that a very large
    file is no single task.
    """
    words = lines.select("src_file", "byte_offset", word_array(strip_cr("line")).alias("words"))
    inside = F.transform(F.slice("words", 2, F.size("words")),
                         lambda word, i: F.struct(F.get("words", i).alias("first_word"), word.alias("second_word")))
    outer = words.select("src_file", F.floor(F.col("byte_offset") / slice_bytes).alias("slice"), "byte_offset",
                         F.get("words", F.lit(0)).alias("head"), F.get("words", F.size("words") - 1).alias("tail"))
    slices = outer.groupBy("src_file", "slice").agg(
        F.min_by("head", "byte_offset").alias("head"), F.max_by("tail", "byte_offset").alias("tail"))

    def joined(ends: DataFrame, group: tuple[str, ...], order: str) -> DataFrame:
        before = F.lag("tail").over(Window.partitionBy(*group).orderBy(order))
        return ends.select(before.alias("first_word"), F.col("head").alias("second_word")).dropna()

    return (words.select(F.inline(inside))
            .unionByName(joined(outer, ("src_file", "slice"), "byte_offset"))
            .unionByName(joined(slices, ("src_file",), "slice")))


def word_collocations(lines: DataFrame, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Pairs of successive words with their count ``n`` and the log-likelihood ratio ``score``.

    The score compares how often the second word follows the first with how
    often it would if words followed each other at random; 10.83 is exceeded by
    chance once in a thousand pairs.  Kept are pairs that occur at least
    ``min_count`` times, more often than expected, and score at least ``min_score``.

    The counted pairs are checkpointed: all totals derive from them, and the
    text is split into words only once.
    """
    checkpoint_root(lines.sparkSession)
    pairs = neighbouring_words(lines).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    begins = pairs.groupBy("first_word").agg(F.sum("n").cast("double").alias("f"))
    ends = pairs.groupBy("second_word").agg(F.sum("n").cast("double").alias("s"))
    total = begins.agg(F.sum("f").alias("total")).scalar()
    n, f, s, rest = F.col("n"), F.col("f"), F.col("s"), F.col("total")

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * rest / (row * column))).otherwise(0.0)

    score = 2 * (cell(n, f, s) + cell(f - n, f, rest - s) + cell(s - n, rest - f, s)
                 + cell(rest - f - s + n, rest - f, rest - s))
    return (pairs.where(n >= min_count).join(begins, "first_word").join(ends, "second_word")
            .withColumn("total", total).where(n > f * s / rest)
            .select("first_word", "second_word", "n", score.alias("score")).where(F.col("score") >= min_score))
