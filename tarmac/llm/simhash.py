"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import free_prefix, releasing
from tarmac.sources.tables import stored

HASH_SEED = 42
_STRIDE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text: each bit is the majority of that bit over its shingles' hashes.

    ASCII letters are lower-cased and words are what ASCII white space
    separates.  A text of fewer words than a shingle is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, _STRIDE):
        ones += np.unpackbits(hashes[i:i + _STRIDE].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``print`` (the fingerprint as a signed BIGINT) of every document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(releasing(of_batches), "id bigint, print bigint").withColumnRenamed("id", id_col)


def close_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that join all those within ``max_bits`` bits of each other.

    Every fingerprint emits all variants within half the radius.  Two
    fingerprints within the radius share a variant, and all that share one
    lie within the radius of each other, so linking each to the smallest of
    them loses no component.  A variant has at most as many holders as it has
    variants itself, 65 for a radius of 2, however many documents there are.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    flips = [sum(1 << bit for bit in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    masks = F.array(*(F.lit(x - (1 << 64) if x >> 63 else x).cast("bigint") for x in flips))
    variants = prints.select("print", F.explode(masks).alias("mask")).select(
        "print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    smallest = F.min("print").over(Window.partitionBy("variant"))
    pairs = variants.select("print", smallest.alias("other")).where("print != other").distinct()
    return pairs.where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest id of the group.  Documents
    without words have fingerprint 0 and are linked like any other.  Rows
    that repeat an id are each returned; a null id never names a group unless
    all of its ids are null.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min(id_col).alias("first"))
    roots = connected_components(close_prints(distinct.select("print"), max_bits))
    distinct = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    groups = distinct.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(distinct.join(groups, "root").select("print", "component_id"), "groups")
    return prints.join(named, "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of :func:`near_duplicates`: that with the smallest id, or one without an id if no other is there."""
    prefix = free_prefix(docs)
    text_hash, (name, print_of, rows_of) = F.xxhash64(text_col), (prefix + n for n in ("id", "hash", "rows"))
    rows = docs.select(text_hash.alias("hash"), F.col(id_col).alias("id")).groupBy("hash", "id").agg(F.count(F.lit(1)).alias("rows"))
    first = F.struct(F.col("id").isNull().alias("none"), "id", "hash", "rows")
    groups = near_duplicates(docs.select(text_hash.alias("hash"), F.col(text_col).alias("text")), shingle_words, max_bits, "hash").select(
        "hash", "component_id").distinct()
    kept = stored(rows.groupBy("hash").agg(F.min(first).alias("first")).join(groups, "hash").groupBy("component_id").agg(
        F.min("first").alias("first")).select(*(F.col(f"first.{n}").alias(prefix + n) for n in ("id", "hash", "rows"))), "kept")
    found = docs.join(kept, F.col(id_col).eqNullSafe(F.col(name)) & (text_hash == F.col(print_of)))
    if kept.where(F.col(rows_of) > 1).take(1):  # rows that repeat both id and text
        found = found.where(F.col(rows_of) == 1).unionByName(found.where(F.col(rows_of) > 1).dropDuplicates([name, print_of]))
    return found.select(*docs.columns)
