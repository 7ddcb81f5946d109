"""Mix document sources to target weights with nested hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import bounded_broadcast
from tarmac.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
HASH_SEED = "mixture"
# A threshold has 60 bits; each histogram settles 12 more of them.
_BITS, _STEP = 60, 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """How many words each source should give to a mixture as large as all sources together.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  In code
    point order of their names, null last, sources weigh ``weights``,
    repeating.  A target stops at ``max_repeats`` times its source's size, and
    what it leaves goes to the others by weight.  Sources that stop are those
    with the least room for their weight, so one running sum in that order
    finds them all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    room = F.lit(max_repeats) * F.col("source_size")
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    whole = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("room").over(before), F.lit(0))
    rows = sizes.withColumns({"weight": weight, "room": room}).withColumn("rate", left / F.sum("weight").over(onward))
    # The first source that stays within its room has the rate of all that do.
    fits = F.first(F.when(F.col("rate") * F.col("weight") <= F.col("room"), F.col("rate")), ignorenulls=True).over(whole)
    return rows.select("source", "source_size", F.least("room", F.coalesce(fits, F.lit(0.0)) * F.col("weight")).alias("target"))


def _hash(name: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(HASH_SEED), name, text), 64 - _BITS)


def _with_limits(rows: DataFrame, limits: DataFrame, source_col: str) -> DataFrame:
    """Join each row to its source's line of ``limits``, whose own name column is dropped."""
    named = bounded_broadcast(limits.withColumnRenamed("source", "_of"))
    return rows.join(named, F.col(source_col).eqNullSafe(F.col("_of"))).drop("_of")


def _refined(rows: DataFrame, bounds: DataFrame, shift: int) -> DataFrame:
    """Split the part of the hash range that holds each source's threshold by the next bits."""
    old = bounds.drop("inside", "documents")
    inside = _with_limits(rows, old.select("source", "start", "rest"), "source").where(
        (F.col("hash") >= F.col("start")) & (F.col("hash") < F.col("start") + F.lit(1 << (shift + _STEP)))
        & (F.col("rest") > 0))
    at = F.shiftright("hash", shift) * F.lit(1 << shift)
    parts = inside.groupBy("source", "rest", at.alias("at")).agg(
        F.sum("size").alias("inside"), F.count(F.lit(1)).alias("documents"))
    upto = F.sum("inside").over(Window.partitionBy("source").orderBy("at"))
    edge = F.struct("at", (F.col("rest") - F.col("upto") + F.col("inside")).alias("rest"), "inside", "documents")
    # The first part up to which the sum reaches the target holds the threshold.
    edges = (parts.withColumn("upto", upto).where("upto >= rest")
             .groupBy(F.col("source").alias("_of")).agg(F.min_by(edge, "at").alias("edge")))
    return old.join(edges, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "source", "source_size", "target", "full",
        F.coalesce("edge.rest", F.lit(0.0)).alias("rest"), F.coalesce("edge.at", "start").alias("start"),
        F.coalesce("edge.inside", F.lit(0)).alias("inside"), F.coalesce("edge.documents", F.lit(0)).alias("documents"))


def _limits(rows: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Per source, how often all of its documents are taken (``full``), and which once more: those whose hash is below
    ``limit`` or in ``more``."""
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.greatest(F.lit(0.0), F.col("target") - F.col("full") * F.col("source_size"))
    bounds = stored(targets.withColumn("full", full).withColumns({
        "rest": rest, "start": F.lit(0).cast("bigint"), "inside": F.lit(0).cast("bigint")}), "bounds")
    for shift in range(_BITS - _STEP, -1, -_STEP):
        bounds = stored(_refined(rows, bounds, shift), "bounds")
        if not bounds.where("documents > 1").take(1):
            break
    # The threshold stays below the target.  Single documents above it fill what is missing.
    limits = bounds.select("source", "source_size", "target", "full", F.col("start").alias("limit"), "rest",
                           F.array().cast("array<bigint>").alias("more"))
    for last in (False, False, True):
        limits = stored(_with_one_more(rows, limits, last), "limits")
    return limits


def _with_one_more(rows: DataFrame, limits: DataFrame, last: bool) -> DataFrame:
    """Add to each source the largest document that still fits; or, as the ``last`` one, that which comes nearest to the target."""
    size, rest = F.col("size"), F.col("rest")
    left = _with_limits(rows, limits.select("source", "limit", "rest", "more"), "source").where(
        (F.col("hash") >= F.col("limit")) & ~F.array_contains("more", F.col("hash")) & (size > 0) & (size < 2 * rest if last else size <= rest))
    nearness = -F.abs(size - rest) if last else size
    best = left.groupBy(F.col("source").alias("_of")).agg(F.max_by(F.struct("hash", "size"), F.struct(nearness, "hash")).alias("best"))
    more = F.when(F.col("best").isNull(), F.col("more")).otherwise(F.array_append("more", F.col("best.hash")))
    return limits.join(best, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "source", "source_size", "target", "full", "limit", (rest - F.coalesce("best.size", F.lit(0))).alias("rest"), more.alias("more"))


def _copies(hashed: Column, limits: DataFrame) -> Column:
    """How often the mixture takes a document of this hash."""
    once_more = (hashed < limits["limit"]) | F.array_contains(limits["more"], hashed)
    return limits["full"] + once_more.cast("bigint")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              _hash(F.col(id_col), F.col(text_col)).alias("hash"), words.alias("size")), "sizes")


def mixture(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, id_col: str = "doc_id",
            text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often a mixture takes each document so that sources meet their targets.

    Returns per document: ``id_col``, ``size`` (its words), ``source_size`` and
    ``target`` (of its source), ``copies`` and ``taken`` (words taken, repeats
    counted).  Every document of a source is taken as often as its target
    allows in full, and those whose hash is below the source's threshold once
    more.  Documents are taken whole: the threshold stops short of the target,
    and up to three single documents fill the rest as closely as they can.

    A threshold is found by histograms: words per source and hash bucket give
    the bucket in which the target falls, and only that bucket is split
    further.  Documents are never sorted, and equal inputs give equal mixtures.
    Null texts have size 0.  Rows that repeat id and text share one hash and
    are taken or left together.
    """
    rows = _sizes(docs, id_col, text_col, source_col)
    limits = bounded_broadcast(_limits(rows, weights, max_repeats))
    copies = _copies(rows["hash"], limits)
    return rows.join(limits, rows["source"].eqNullSafe(limits["source"])).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as :func:`mixture` takes it."""
    limits = bounded_broadcast(_limits(_sizes(docs, id_col, text_col, source_col), weights, max_repeats))
    copies = _copies(_hash(docs[id_col], docs[text_col]), limits)
    own = [docs[c] for c in docs.columns]
    return docs.join(limits, docs[source_col].eqNullSafe(limits["source"])).select(
        *own, F.explode(F.array_repeat(F.lit(True), copies.cast("int")))).select(*own)
