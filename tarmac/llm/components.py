"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.tables import stored



def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two BIGINT columns, one row per link, in any direction and
    with repeats; a link of a node to itself says nothing.  The result has
    ``node`` and ``component`` for each node that is not the smallest of its
    component.  Links with a null end are ignored.

    Each pass hooks the larger neighbours of a node to its smallest one, then
    the node and its smaller neighbours to the smallest of those.  The passes
    needed grow with the logarithm of the longest chain, and no step gathers
    a node's neighbours in one place: minima combine before their shuffle.
    """
    a, b = links.columns
    now = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low"))).distinct(), "links")
    seen = _digest(now)
    while seen[0]:
        both = now.select("node", F.col("low").alias("other")).union(now.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        up = (both.where(F.col("other") > F.col("node")).join(lowest, "node")
              .select(F.col("other").alias("node"), F.least("node", "low").alias("low")).distinct())
        lowest = up.groupBy("node").agg(F.min("low").alias("least"))
        down = up.join(lowest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        now = stored(down.where("node != low").union(lowest).distinct(), "links")
        before, seen = seen, _digest(now)
        if before == seen:
            break
    return now.select("node", F.col("low").alias("component"))
