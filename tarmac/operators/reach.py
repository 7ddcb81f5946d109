"""Airport reachability: breadth-first search from every origin at once.

Each round joins the newly reached pairs with the flight edges and keeps
the pairs not reached before, so every pair is found at its fewest legs.
Edges are the distinct operated (origin, dest) pairs, bounded by the square
of the number of airports; they are broadcast when their measured size
allows.  Each round's frontier is checkpointed to cut the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import bounded_broadcast
from tarmac.session import checkpoint_root


def flight_edges(typed: DataFrame) -> DataFrame:
    """Distinct (origin, dest) pairs of flights that were not cancelled."""
    return typed.filter(~F.col("cancelled")).select("origin", "dest").distinct()


def airport_reachability(typed: DataFrame, max_legs: int | None = None) -> DataFrame:
    """Pairs (origin, dest), dest != origin, reachable by operated flights, with fewest ``legs``."""
    checkpoint_root(typed.sparkSession)
    edges = flight_edges(typed).checkpoint()
    step = bounded_broadcast(edges.select(F.col("origin").alias("_via"), F.col("dest").alias("_to")))
    frontier = edges.filter(F.col("origin") != F.col("dest")).withColumn("legs", F.lit(1))
    frontier = frontier.checkpoint()
    levels = [frontier]
    legs = 1
    while max_legs is None or legs < max_legs:
        reached = reduce(DataFrame.unionByName, levels).select("origin", "dest")
        nxt = (
            frontier.join(step, frontier["dest"] == step["_via"])
            .select("origin", F.col("_to").alias("dest"))
            .filter(F.col("origin") != F.col("dest"))
            .distinct()
            .join(reached, ["origin", "dest"], "left_anti")
        )
        legs += 1
        nxt = nxt.withColumn("legs", F.lit(legs)).checkpoint()
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    return reduce(DataFrame.unionByName, levels).withColumn("legs", F.col("legs").cast("int"))
