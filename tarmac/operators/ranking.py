"""Top-k reports with competition ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """Rows whose competition rank by ``order_col`` descending is at most ``k``.

    Ties share the lowest rank (1, 1, 3) and ties at the cut are all kept.
    The k-th value is found with a distributed top-k.  Every value at or
    above it occurs among the top k rows, so there are at most ``k`` such
    distinct values: only they are ranked in one task, each with the number
    of rows above it, and the ranks are broadcast back onto the rows.
    """
    if k < 1:
        return df.limit(0).withColumn("rank", F.lit(None).cast("int"))
    cut = df.orderBy(F.col(order_col).desc()).limit(k).select(F.min(order_col)).scalar()
    head = df.filter(F.col(order_col) >= cut)
    values = head.groupBy(order_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(
        order_col, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return head.join(F.broadcast(ranks), order_col).filter(F.col("rank") <= k)
