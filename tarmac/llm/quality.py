"""Score the quality of documents from word vectors that the whole corpus gives by random indexing."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tarmac.llm.storage import releasing
from tarmac.llm.training import Network, fold, training_labels

# Words fall into hash buckets, so that the vectors have a fixed size whatever the vocabulary.
BUCKETS, DIMENSIONS, SIGNS = 1 << 15, 32, 4
_STRIDE = 1 << 16
# Runs of letters and digits, and runs of anything else but white space.
_PIECES = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


def buckets_of(text: bytes | None) -> np.ndarray:
    """The hash bucket of every word and every run of punctuation."""
    pieces = _PIECES.findall(text or b"")
    return np.fromiter(map(zlib.crc32, pieces), np.uint32, len(pieces)).astype(np.int64) % BUCKETS


def _context_sums(rows: Iterator[Row]) -> Iterator[np.ndarray]:
    """Give each text a sparse random vector, and add it to each of its words once per occurrence."""
    sums = np.zeros(BUCKETS * DIMENSIONS, np.float64)
    for row in rows:
        text = bytes(row[0] or b"")
        words = buckets_of(text) * DIMENSIONS
        rng = np.random.default_rng(zlib.crc32(text))
        for place, sign in zip(rng.integers(DIMENSIONS, size=SIGNS), rng.choice((-1.0, 1.0), SIGNS), strict=True):
            np.add.at(sums, words + place, sign)
    yield sums.astype(np.float32)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A unit vector per word bucket: the sum of the random vectors of all texts that hold the word.

    Words of the same texts get similar vectors.  All documents count.  Each
    task sends one array of fixed size, and tasks are summed in a tree, so
    neither the driver nor any task holds more than a few of them.  Texts come
    to one Python worker per task, some at a time.
    """
    size = BUCKETS * DIMENSIONS
    sums = (docs.select(F.col(text_col).cast("binary")).rdd.mapPartitions(_context_sums)
            .treeAggregate(np.zeros(size, np.float32), np.add, np.add, depth=3))
    vectors = sums.reshape(BUCKETS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: bytes | None, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of a text's words, its length, and the logarithm of their number."""
    words = buckets_of(text)
    mean = sum((vectors[words[i:i + _STRIDE]].sum(0) for i in range(0, len(words), _STRIDE)), np.zeros(DIMENSIONS))
    mean = mean / max(1, len(words))
    return np.append(mean, (np.linalg.norm(mean), np.log1p(len(words))))


def learn_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, max_labels: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Callable[[pa.Array], pa.Array]:
    """Learn from labelled documents how likely a text is good.

    The word vectors come from all documents; the network learns from at most
    ``max_labels`` labelled ones outside fold ``held_out`` of ``folds``.  Returns
    a function from an Arrow array of binary texts to their scores, for use in
    Spark's tasks.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, text_col))

    def features(texts: pa.Array) -> np.ndarray:
        return np.array([pooled(text.as_py(), vectors.value) for text in texts]).reshape(len(texts), DIMENSIONS + 2)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [row.astype("<f4").tobytes() for row in features(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.binary())], ["id", "label", "features"])

    known = training_labels(labels, label_col, fold("doc_id", folds) == held_out, max_labels)
    labelled = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text")).join(
        F.broadcast(known), F.col("id") == F.col("label_id")).select("id", "label", "text")
    rows = labelled.mapInArrow(releasing(pool), "id bigint, label int, features binary").groupBy("id").agg(
        F.max("features").alias("features"), F.max("label").alias("label")).orderBy("id").collect()
    x = np.array([np.frombuffer(r.features, "<f4") for r in rows], float).reshape(len(rows), DIMENSIONS + 2)
    network = Network(x, np.array([r.label for r in rows]))
    return lambda texts: pa.array(network.probabilities(features(texts)), pa.float64())


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, threshold: float = 0.5,
                   id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Score every document by a model of :func:`learn_quality`.

    Returns per document: ``id_col``, ``held_out`` (its fold gave no labels),
    ``score`` from 0 to 1 and ``predicted``.  Scores depend on the text alone;
    null counts as empty.  Without labels every score lies near one half.
    """
    scores_of = learn_quality(docs, labels, folds, held_out, id_col=id_col, text_col=text_col, **options)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), scores_of(batch.column(1))], ["id", "score"])

    scores = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary")).mapInArrow(releasing(score), "id bigint, score double")
    return scores.select(F.col("id").alias(id_col), (fold("id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_scores` would not reject, each judged where it lies: no text is shuffled."""
    scores_of = learn_quality(docs, labels, text_col=text_col, **options)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.greater_equal(scores_of(batch.column(place).cast(pa.binary())), threshold))

    return docs.mapInArrow(releasing(keep), docs.schema)
