"""Near-duplicate embedding vectors by cosine similarity, found in quantised tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.sources.tables import stored

# Vectors in a tile's side, and rows of a tile multiplied at a time.
TILE = 4096
_STRIP = 512
# Sums of products of 8-bit codes are exact in single precision up to this many dimensions.
_EXACT_DIMS = (1 << 24) // (127 * 127)


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, the scale of each, and a bound on the length of what rounding took away."""
    scale = np.abs(units).max(1) / 127
    codes = np.rint(units / scale[:, None])
    error = np.linalg.norm(units - codes * scale[:, None], axis=1) * (1 + 1e-9) + 1e-12
    return codes.astype(np.int8), scale, error


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node reachable over the links ``a``-``b``."""
    low = np.arange(size)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all() and (low[a] == low[b]).all():
            return low
        low = new


def links_in_tile(left: np.ndarray, right: np.ndarray, min_cosine: float, same: bool
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of linked vectors of two blocks of unit vectors, some rows of the tile at a time.

    The product of the 8-bit codes gives each cosine up to a bound that both
    vectors' rounding errors set; only pairs that may reach the threshold are
    computed again in double precision.
    """
    (codes, scale, error), (codes2, scale2, error2) = quantise(left), quantise(right)
    exact = np.float32 if left.shape[1] <= _EXACT_DIMS else np.float64
    across = codes2.astype(exact).T
    for i in range(0, len(left), _STRIP):
        rows = slice(i, i + _STRIP)
        cosine = (codes[rows].astype(exact) @ across) * scale[rows, None] * scale2
        cosine += error[rows, None] + (1 + error[rows, None]) * error2
        a, b = np.nonzero(cosine >= min_cosine - 1e-9)
        a += i
        if same:
            a, b = a[a < b], b[a < b]
        near = np.concatenate([np.einsum("ij,ij->i", left[a[k:k + TILE]], right[b[k:k + TILE]])
                               for k in range(0, len(a), TILE)] or [np.zeros(0)]) >= min_cosine
        yield a[near], b[near]


def _pack(dims: int):
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, copies, vectors = [], [], []
        for frame in frames:
            ids.append(frame["id"].to_numpy(np.int64))
            copies.append(frame["copies"].to_numpy(np.int64))
            vectors.append(np.stack(frame["vector"].to_list()).astype(np.float64).reshape(-1, dims))
        if ids:
            yield pd.DataFrame({"ids": [np.concatenate(ids).tobytes()], "copies": [np.concatenate(copies).tobytes()],
                                "vectors": [np.concatenate(vectors).astype("<f4").tobytes()]})
    return blocks


def _match(dims: int, min_cosine: float):
    def unit(block: pd.Series) -> np.ndarray:
        rows = np.frombuffer(block["vectors"], "<f4").astype(np.float64).reshape(-1, dims)
        rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def tile(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("block")
        left, right = frame.iloc[0], frame.iloc[-1]
        same = left["low"] == left["high"]
        if not same and len(frame) == 1:  # the other block is empty
            return pd.DataFrame({"id": [], "links": [], "low": []}, dtype=np.int64)
        ids, copies = (np.concatenate([np.frombuffer(x[name], np.int64) for x in ([left] if same else [left, right])])
                       for name in ("ids", "copies"))
        shift, links, trees = 0 if same else len(left["ids"]) // 8, np.zeros(len(ids), np.int64), []
        for a, b in links_in_tile(unit(left), unit(right), min_cosine, same):
            b = b + shift
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
            low = _forest(a, b, len(ids))
            node = np.flatnonzero(low != np.arange(len(ids)))
            trees.append((node, low[node]))
        low = _forest(*map(np.concatenate, zip(*trees, strict=True)), len(ids))
        found = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[found], "links": links[found], "low": ids[low[found]]})
    return tile


def near_vectors(table: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """Link vectors of cosine ``min_cosine`` or more, all against all, and name their groups.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links)
    and ``kept`` (true for that smallest one).  Vectors that are null, empty,
    zero, or hold a null or non-finite component link with nothing.  Vectors
    of different lengths are compared only within their length.

    Equal vectors are compared once, whatever their number.  The rest are
    packed into blocks, and each pair of blocks is one tile of work.  A tile
    returns counts and a spanning forest, never its pairs, so dense groups
    stay small.  The work grows with the square of the distinct vectors.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    sound = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    distinct = stored(rows.where("vector is not null").groupBy("vector")
                      .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.size("vector").alias("dims")),
                      "vectors")
    found = spark.createDataFrame([], "id bigint, links bigint, low bigint")
    for dims, count in distinct.groupBy("dims").count().orderBy("dims").collect():
        n = math.ceil(count / TILE)
        blocks = (distinct.where(F.col("dims") == dims).select("id", "copies", "vector").repartition(n)
                  .mapInPandas(_pack(dims), "ids binary, copies binary, vectors binary"))
        # Partitions are numbered from 0, and each holds one block.
        blocks = stored(blocks.withColumn("block", F.spark_partition_id()), "blocks")
        tiles = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        tiles = tiles.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        found = found.union(tiles.groupBy("low", "high").applyInPandas(
            _match(dims, min_cosine), "id bigint, links bigint, low bigint"))
    found = stored(found, "tiles")
    roots = connected_components(found.select("id", "low"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return rows.join(groups, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))
