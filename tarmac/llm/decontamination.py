"""Find passages of benchmark items in a corpus with a positional inverted index."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import releasing
from tarmac.operators.joins import bounded_broadcast
from tarmac.sources.tables import stored


# Words are runs of digits, lower-case letters and bytes of non-ASCII characters; all else parts them.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Words in an index segment, and the empty positions that keep a window from spanning two documents.
SEGMENT_WORDS = 1 << 21
GAP = 64
# Bytes of benchmark text that go to every task at once, and candidate places examined at a time.
SLICE_BYTES = 16 << 20
_CANDIDATES = 1 << 21

_SEGMENT_DDL = ("documents array<bigint>, lengths array<bigint>, starts binary, terms binary, counts binary, "
                "positions binary")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each segment's words one after the other, and list the positions of each term."""
    def flush() -> pa.RecordBatch:
        ids = np.concatenate(words)
        starts = np.cumsum([0, *(len(w) + GAP for w in words[:-1])])
        positions = np.concatenate([np.arange(len(w), dtype=np.int32) + s for w, s in zip(words, starts, strict=True)])
        order = np.argsort(ids, kind="stable")
        values = [names, [len(w) for w in words], starts.astype("<i8").tobytes(), b" ".join(terms),
                  np.bincount(ids, minlength=len(terms)).astype("<i8").tobytes(), positions[order].astype("<i4").tobytes()]
        kinds = [pa.list_(pa.int64())] * 2 + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                          ["documents", "lengths", "starts", "terms", "counts", "positions"])

    names, words, size = [], [], 0
    terms: defaultdict[bytes, int] = defaultdict()
    terms.default_factory = terms.__len__
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found = words_of(text.as_py())
            names.append(name)
            words.append(np.fromiter(map(terms.__getitem__, found), np.int32, len(found)))
            size += len(found) + GAP
            if size >= SEGMENT_WORDS:
                yield flush()
                names, words, size = [], [], 0
                terms.clear()
    if names:
        yield flush()


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every word of every document, in segments of whole documents, and store the index.

    A segment lists its documents and, for each of its terms, the positions
    where it stands.  One index serves any number of benchmarks.
    """
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return stored(rows.mapInArrow(releasing(_segments), _SEGMENT_DDL).withColumn("segment", F.monotonically_increasing_id()), "index")


class Windows:
    """The windows of benchmark items: ``width`` consecutive words, or a shorter item as a whole."""

    def __init__(self, items: list[tuple], width: int):
        self.terms: dict[bytes, int] = {}
        self.by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.names = [name for name, _ in items]
        rows = defaultdict(list)
        for item, (_, text) in enumerate(items):
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words_of(text)]
            size = min(width, len(ids))
            rows[size] += [(item, *ids[i:i + size]) for i in range(len(ids) - size + 1) if size]
        for size, found in rows.items():
            if found:
                distinct = np.unique(np.array(found), axis=0)
                self.by_width[size] = distinct[:, 0], distinct[:, 1:]


def occurrences(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, slop: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of windows in one segment: window, position, and whether each word stands exactly in its place.

    ``terms`` has a row of term numbers per window, -1 where the segment lacks
    the word.  The list of each window's rarest term gives the candidate
    places; the other terms' lists, moved by their offsets, are intersected
    with them from the rarest on.  Up to ``slop`` words off still counts as near.
    """
    whole = np.flatnonzero((terms >= 0).all(1))
    if not len(whole):
        return
    terms = terms[whole]
    order = np.argsort(counts[terms], axis=1, kind="stable")
    ends = np.cumsum(counts)
    span = int(positions.max()) + 2 * GAP + 1
    keys = np.repeat(np.arange(len(counts)), counts) * span + positions + GAP
    rarest = terms[np.arange(len(terms)), order[:, 0]]
    groups = np.cumsum(counts[rarest]) // _CANDIDATES
    for group in np.unique(groups):
        mine = np.flatnonzero(groups == group)
        sizes = counts[rarest[mine]]
        window = np.repeat(mine, sizes)
        within = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = positions[ends[rarest[window]] - counts[rarest[window]] + within] - order[window, 0]
        exact = np.ones(len(window), bool)
        for rank in range(1, terms.shape[1]):
            offset = order[window, rank]
            target = terms[window, offset] * span + place + offset + GAP
            at = np.searchsorted(keys, target)
            right = keys[np.minimum(at, len(keys) - 1)]
            same = right == target
            near = same | (np.abs(right - target) <= slop) | (np.abs(keys[np.maximum(at - 1, 0)] - target) <= slop)
            window, place, exact = window[near], place[near], (exact & same)[near]
        yield whole[window], place, exact


def _search(windows: Windows, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                local = dict(zip(part["terms"].split(b" "), count(), strict=False))
                numbers = np.array([local.get(t, -1) for t in windows.terms], np.int64)
                counts, positions = np.frombuffer(part["counts"], "<i8"), np.frombuffer(part["positions"], "<i4").astype(np.int64)
                starts = np.frombuffer(part["starts"], "<i8")
                for width, (items, terms) in windows.by_width.items():
                    for window, place, exact in occurrences(numbers[terms], counts, positions, slop) if len(positions) else ():
                        document = np.searchsorted(starts, place + slop, "right") - 1
                        found = np.unique(np.stack([document, items[window], place, exact]), axis=1)
                        document = found[0]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(document), part["segment"])), pa.array(document),
                             pa.array([windows.names[i] for i in found[1]], pa.string()),
                             pa.array(found[2] - starts[document]), pa.array(np.full(len(document), width)),
                             pa.array(found[3].astype(bool))],
                            ["segment", "document", "item", "start", "width", "exact"])
    return search


def passages(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 2, id_col: str = "item_id",
             text_col: str = "text") -> DataFrame:
    """Every place where a window of an item stands in an indexed document.

    Returns ``segment``, ``document`` (its place in the segment), ``item``,
    ``start`` and ``width`` in words, and ``exact``: true for the same words in a
    row, false when some are up to ``slop`` words off their place.  Items go to
    the tasks in slices of bounded size, one search of the index for each.
    """
    if width + 2 * slop > GAP:
        raise ValueError(f"windows and slop may not exceed {GAP} words")
    items = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = math.ceil(size / SLICE_BYTES) or 1
    found = None
    for i in range(slices):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == i).collect()
        windows = Windows([(r.id, bytes(r.text)) for r in rows], width)
        part = index.select("segment", "starts", "terms", "counts", "positions").mapInArrow(
            releasing(_search(windows, slop)), "segment bigint, document bigint, item string, start bigint, width bigint, exact boolean")
        found = part if found is None else found.union(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 2, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns per document: ``id_col``, ``n_words``, ``n_hit`` (words inside any
    exact passage), ``n_items`` and ``items_sha256`` (over the ids of items with
    exact passages, sorted as strings and joined by commas), ``contaminated``
    (any word hit) and ``n_near_items`` (items with exact or near passages).
    Null and empty texts have no words.  Items without words match nothing;
    items that repeat an id count once.
    """
    index = positional_index(docs, id_col, text_col)
    found = passages(index, items, width, slop, item_col, item_text_col)
    exact = F.col("exact")
    # Windows that start within the last one add only the words beyond its end.
    hits = F.aggregate(
        F.array_sort(F.collect_set(F.when(exact, F.struct("start", "width")))),
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("end")),
        lambda s, x: F.struct(
            (s.words + F.greatest(F.lit(0), x.start + x.width - F.greatest(s.end, x.start))).alias("words"),
            F.greatest(s.end, x.start + x.width).alias("end")), lambda s: s.words)
    names = F.array_sort(F.collect_set(F.when(exact, F.col("item"))))
    per_document = found.groupBy("segment", "document").agg(
        hits.alias("n_hit"), names.alias("items"), F.count_distinct("item").alias("n_near_items"))
    everything = index.select("segment", F.posexplode(F.arrays_zip("documents", "lengths")).alias("document", "row"))
    items_hit = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return everything.join(per_document, ["segment", "document"], "left").select(
        F.col("row.documents").alias(id_col), F.col("row.lengths").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items_hit).cast("bigint").alias("n_items"), F.sha2(F.array_join(items_hit, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"))


def decontaminated(docs: DataFrame, items: DataFrame, width: int = 10, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has no exact passage of an item, whatever their ids."""
    texts = docs.select(F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    bad = stored(contamination(texts, items, width, id_col="hash").where("contaminated").select("hash").distinct(), "contaminated")
    return docs.join(bounded_broadcast(bad), F.xxhash64(docs[text_col]) == bad["hash"], "left_anti")
