"""Files that share most of their words."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.files import file_copies
from tarmac.operators.text import word_occurrences
from tarmac.sources.tables import stored

# Distinct words of all files in a block; a file with fewer than _LEAST counts as that many.
BLOCK_WORDS = 1 << 22
_LEAST = 128
# Files of two blocks that are compared at a time.
_ROWS, _COLUMNS = 512, 4096


def _sketches(owner: np.ndarray, words: np.ndarray, files: int, smallest: int) -> np.ndarray:
    """A row of bits per file: whether an odd number of its words falls on each."""
    bits = 8 * max(_LEAST, 1 << int(smallest).bit_length() - 1)
    sketches = np.zeros(files * bits, np.int8)
    np.bitwise_xor.at(sketches, owner * bits + words % bits, np.int8(1))
    return sketches.reshape(files, bits)


def _similar(min_similarity: float) -> Callable[[pa.Table], pa.Table]:
    apart = (1 - min_similarity) / (1 + min_similarity)

    def tile(files: pa.Table) -> pa.Table:
        sizes = files["size"].to_numpy()
        ends = np.cumsum(sizes)
        encoded = pa.chunked_array([chunk.flatten() for chunk in files["words"].chunks]).combine_chunks().dictionary_encode()
        words, held = encoded.indices.to_numpy(), np.zeros(len(encoded.dictionary), bool)
        sketches = _sketches(np.repeat(np.arange(len(sizes)), sizes), words, len(sizes), sizes.min())
        bits = sketches.shape[1]
        low, high, block = (files[name].to_numpy() for name in ("low", "high", "block"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)

        def signs(rows: np.ndarray) -> np.ndarray:
            return 1 - 2 * sketches[rows].astype(np.float32)

        found = [np.zeros((3, 0), np.int64)]
        for j in range(0, len(right), _COLUMNS):
            columns = right[j:j + _COLUMNS]
            across = signs(columns).T
            for i in range(0, len(left), _ROWS):
                rows = left[i:i + _ROWS]
                # Half of what a product lacks to ``bits`` is the number of bits that differ.
                least = bits - 1e-3 - 2 * apart * (sizes[rows, None] + sizes[columns])
                near = (signs(rows) @ across >= least) & ((low[0] != high[0]) | (rows[:, None] < columns))
                for a, row in zip(rows, near, strict=True):
                    others = columns[row]
                    if len(others):
                        mine = words[ends[a] - sizes[a]:ends[a]]
                        held[mine] = True
                        theirs = np.concatenate([words[ends[b] - sizes[b]:ends[b]] for b in others])
                        starts = np.cumsum(sizes[others]) - sizes[others]
                        found.append(np.stack([np.full(len(others), a), others, np.add.reduceat(held[theirs], starts, dtype=np.int64)]))
                        held[mine] = False
        a, b, shared = np.concatenate(found, axis=1)
        similarity = shared / (sizes[a] + sizes[b] - shared)
        kept = (similarity >= min_similarity) & (shared > 0)
        names = files["src_file"]
        return pa.table({"src_file_a": names.take(pa.array(a[kept])), "src_file_b": names.take(pa.array(b[kept])),
                         "shared_words": shared[kept], "similarity": similarity[kept]})
    return tile


def similar_sets(files: DataFrame, min_similarity: float) -> DataFrame:
    """All pairs of ``files`` (``src_file``, distinct ``words``, their number ``size``) that are similar enough.

    Files are packed into blocks of like size, and each pair of blocks whose
    sizes allow the similarity is one tile of work.  A tile compares short
    sketches first: every bit in which two differ stands for a word that only
    one of the files holds.  So no similar pair is lost, and words are counted
    for few others.
    """
    files = files.withColumn("band", F.length(F.bin("size")))  # below 2**band words, but not below half of that
    weights = files.groupBy("band").agg(F.sum(F.greatest("size", F.lit(_LEAST))).alias("words")).orderBy("band").collect()
    blocks, count = {}, 0
    for band, words in weights:
        blocks[band] = (count, math.ceil(words / BLOCK_WORDS))
        count += blocks[band][1]
    plan = []
    for band, (first, number) in blocks.items():
        near = [at for other, at in blocks.items() if 2 << min(band, other) > min_similarity * (1 << max(band, other))]
        plan.append((band, first, number, near[0][0], sum(near[-1]) - 1))
    plan = files.sparkSession.createDataFrame(plan, "band int, first bigint, number bigint, since bigint, until bigint")
    tiles = files.join(F.broadcast(plan), "band").select(
        "src_file", "words", "size", (F.col("first") + F.pmod(F.xxhash64("src_file"), "number")).alias("block"),
        F.explode(F.sequence("since", "until")).alias("other"))
    tiles = tiles.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return tiles.groupBy("low", "high").applyInArrow(
        _similar(min_similarity), "src_file_a string, src_file_b string, shared_words bigint, similarity double")


def similar_files(lines: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of files whose sets of words overlap by ``min_similarity`` or more, without copies of each other.

    The similarity is the number of shared distinct words over that of all
    distinct words of both.  Copies are compared once and then take part in
    every pair of their original.
    """
    copies = stored(file_copies(lines).select("src_file", "original_file"), "copies")
    originals = lines.join(copies, "src_file", "left_anti")
    words = word_occurrences(originals, "src_file").groupBy("src_file").agg(F.collect_set("word").alias("words"))
    files = stored(words.withColumn("size", F.size("words").cast("bigint")), "words")
    similar = stored(similar_sets(files, min_similarity), "pairs")
    members = copies.select(F.col("original_file").alias("first"), "src_file").unionByName(
        files.select(F.col("src_file").alias("first"), "src_file"))
    both = (similar.join(members.select(F.col("first").alias("src_file_a"), F.col("src_file").alias("one")), "src_file_a")
            .join(members.select(F.col("first").alias("src_file_b"), F.col("src_file").alias("other")), "src_file_b"))
    return both.select(F.least("one", "other").alias("file_a"), F.greatest("one", "other").alias("file_b"), "shared_words", "similarity")
