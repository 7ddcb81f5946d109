"""Find stretches of text that repeat themselves word by word, and cut them down to one period."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def suffix_tree(symbols: list[int]) -> tuple[list[int], list[int], list[int], np.ndarray]:
    """Ukkonen's suffix tree of ``symbols``, whose last one stands nowhere else.

    Returns per node its parent and the start and end of the edge to it, and
    the nodes in the order of parent and first symbol.  Node 0 is the root.
    """
    size, width = len(symbols), max(symbols) + 1
    parent, start, end, link = [0], [0], [0], [0]
    child: dict[int, int] = {}
    node, edge, length, waiting = 0, 0, 0, 0  # where the longest suffix that stands elsewhere too ends
    for i, symbol in enumerate(symbols):
        waiting += 1
        last = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(parent)
                parent.append(node)
                start.append(i)
                end.append(size)
                link.append(0)
                if last:
                    link[last] = node
                    last = 0
            else:
                first = start[below]
                span = min(end[below], i + 1) - first
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if symbols[first + length] == symbol:
                    length += 1
                    if last:
                        link[last] = node
                    break
                middle = len(parent)  # split the edge, and hang a leaf on the new node
                parent += (node, middle)
                start += (first, i)
                end += (first + length, size)
                link += (0, 0)
                child[key] = middle
                child[middle * width + symbol] = middle + 1
                child[middle * width + symbols[first + length]] = below
                start[below] = first + length
                parent[below] = middle
                if last:
                    link[last] = middle
                last = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    keys = np.fromiter(child, np.int64, len(child))
    nodes = np.fromiter(child.values(), np.int64, len(child))
    return parent, start, end, nodes[np.argsort(keys)]


class Extensions:
    """How far two suffixes of a sequence agree, in constant time: the depth of their lowest common ancestor.

    An Euler tour through the suffix tree notes the depth of the node above
    between any two leaves.  The ancestor of two leaves is the shallowest node
    noted between them, and minima over powers of two find it.
    """

    def __init__(self, symbols: list[int]):
        parent, start, end, ordered = suffix_tree(symbols)
        size = len(symbols)
        depth = [0] * len(parent)
        above = np.asarray(parent)[ordered]
        firsts = np.searchsorted(above, np.arange(len(parent) + 1)).tolist()
        ordered = ordered.tolist()
        tour, seen, leaves = [], [0] * size, []
        stack = ordered[firsts[0]:firsts[1]][::-1]
        while stack:
            node = stack.pop()
            up = depth[parent[node]]
            tour.append(up)  # the walk comes down from the parent
            depth[node] = up + end[node] - start[node]
            if end[node] == size:
                seen[size - depth[node]] = len(tour)
                leaves.append(size - depth[node])
            else:
                stack += ordered[firsts[node]:firsts[node + 1]][::-1]
        self.seen = np.asarray(seen)
        #: Suffixes by rank, and the rank of each.
        self.rank = np.empty(size, np.int64)
        self.rank[leaves] = np.arange(size)
        self.minima = [np.asarray(tour, np.int32)]
        while 2 << len(self.minima) - 1 <= len(tour):
            row, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(row[:-step], row[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The lengths of the common beginnings of the suffixes at ``a`` and ``b``, which differ."""
        low, high = np.minimum(self.seen[a], self.seen[b]), np.maximum(self.seen[a], self.seen[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            rows = level == k
            found[rows] = np.minimum(self.minima[k][low[rows]], self.minima[k][high[rows] - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one of smaller rank; the last place has itself."""
    after = [len(rank) - 1] * len(rank)
    stack: list[int] = []
    for i, r in enumerate(rank):
        while stack and rank[stack[-1]] > r:
            after[stack.pop()] = i
        stack.append(i)
    return after


def runs_in(words: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """All runs of a sequence of word numbers, as rows of start, length and smallest period.

    Every run holds a word sequence that is smaller than all of its own
    endings, in the order of the word numbers or in the opposite one, as a
    period.  The longest such sequence at each place reaches to the next
    smaller (or greater) suffix.  Each is extended in both directions, by the
    suffix tree of the sequence and that of its reversal.
    """
    size = len(words)
    forward = Extensions([*(words + 1).tolist(), 0])
    places = np.arange(size)
    ends = np.stack([_next_smaller(forward.rank.tolist())[:-1], _next_smaller((size + 1 - forward.rank).tolist())[:-1]])
    starts, ends = np.tile(places, 2), ends.ravel()
    starts, ends = starts[ends < size], ends[ends < size]
    pairs = np.unique(starts * (size + 1) + ends)
    starts, ends = pairs // (size + 1), pairs % (size + 1)
    right = forward(starts, ends)
    del forward
    backward = Extensions([*(words[::-1] + 1).tolist(), 0])
    left = backward(size - starts, size - ends)
    period = ends - starts
    found = np.stack([starts - left, period + right + left, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least_words, least_periods * period)], axis=0)


def _stretches(words: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[int, int]]:
    """Parts of a sequence outside of which no run can lie, from start to end.

    Past its first period, each word of a run has stood before, at most one
    period back.  So for each range of periods only long enough stretches of
    such words are left.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    back = np.full(size, size + 1)
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    edges = np.zeros(size + 1, np.int64)
    period = 1  # the longest of the range; the shortest is over half of it
    while (least_periods * (period // 2 + 1)) <= size:
        near = np.concatenate([[0], (back <= period).astype(np.int8), [0]])
        starts, ends = np.flatnonzero(np.diff(near) == 1), np.flatnonzero(np.diff(near) == -1)
        long = ends - starts >= max(least_words - period, (least_periods - 1) * (period // 2 + 1))
        np.add.at(edges, np.maximum(0, starts[long] - period), 1)
        np.add.at(edges, ends[long], -1)
        period *= 2
    inside = np.concatenate([[0], (np.cumsum(edges)[:-1] > 0).astype(np.int8), [0]])
    yield from zip(np.flatnonzero(np.diff(inside) == 1).tolist(), np.flatnonzero(np.diff(inside) == -1).tolist(), strict=True)


def find_runs(words: list[str], least_words: int = 24, least_periods: int = 3) -> np.ndarray:
    """Runs of a text's words, as rows of start, length and smallest period, by start, then period."""
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = [runs_in(np.unique(ids[a:b], return_inverse=True)[1], least_words, least_periods) + (a, 0, 0)
             for a, b in _stretches(ids, least_words, least_periods)]
    rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words joined by spaces, without those that any run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(edges)[:-1] > 0
    return " ".join(words if not dropped.any() else [w for w, drop in zip(words, dropped.tolist(), strict=True) if not drop])


def periodic_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find every run of every text, and the text that is left without the repetitions.

    A run is a stretch of consecutive words that repeats with a smallest
    period, is at least ``least_words`` and ``least_periods`` periods long, and
    cannot be extended.  ``least_periods`` is 2 or more.  Words are what ASCII
    white space separates.  Returns per row ``id_col``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``, the words outside of repetitions joined by single spaces.
    Null and empty texts have no words.  Each text is handled as a whole by one task.
    """
    if least_periods < 2:
        raise ValueError("least_periods must be at least 2")
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = _WORDS.findall(text.as_py() or "")
                found = find_runs(words, least_words, least_periods)
                runs.append([dict(zip(("start", "length", "period"), row, strict=True)) for row in found.tolist()])
                texts.append(collapsed(words, found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(span)), pa.array(texts, pa.string())],
                                             ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(search, "id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
                           ).withColumnRenamed("id", id_col)


def _strongest(runs: Column) -> Column:
    """The run of most periods; the first of equals, null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and digests of what :func:`periodic_runs` found, with the run of most periods of each text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    best = F.col("best")
    return found.withColumn("best", _strongest(F.col("runs"))).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), best.start.alias("start"), best.length.alias("length"),
        best.period.alias("period"), F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
