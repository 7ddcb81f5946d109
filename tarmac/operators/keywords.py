"""Words that set one file apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import strip_cr
from tarmac.operators.text import word_array, word_counts_by_file


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that stand in it often and in few other files.

    A word's ``score`` is its count ``n`` in the file times the logarithm of all
    files over the ``files`` that hold it; files without words do not count, nor
    do words that every file holds.  Scores that agree in six decimals are
    equal, and the smaller word comes first.

    The rank filter stands directly above its window, so that each task keeps
    only ``k`` words per file before they are shuffled.
    """
    counts = word_counts_by_file(lines)
    total = lines.where(F.size(word_array(strip_cr("line"))) > 0).agg(F.count_distinct("src_file")).first()[0]
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.col("n") * F.log(F.lit(total) / F.col("files"))
    scored = counts.join(holding, "word").where(F.col("files") < total).withColumn("score", score)
    best = Window.partitionBy("src_file").orderBy(F.round("score", 6).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "src_file", "rank", "word", "n", "files", "score")
