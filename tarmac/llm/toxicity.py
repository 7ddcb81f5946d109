"""Score the toxicity of documents by a learned lexicon that also finds misspelled terms."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.training import Network, fold, training_labels

_WORDS = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile("[\"“”„«»]")
# Terms of at least so many letters are also found with one letter wrong.
FUZZY_LETTERS = 5
STEM_LETTERS = range(4, 8)
# Characters before and after a hit that tell whether it is quoted.
CONTEXT = 60


class Matcher(dict):
    """Words mapped to the lexicon terms they match, as ``(term, edits)``, or None.

    The lexicon is a trie.  The states of an automaton that allows one edit
    are sets of trie nodes with the edits used so far; reading a letter moves
    all of them at once.  Each move is worked out when first needed and then
    remembered.  A lexicon term that ends in ``*`` is a stem, which matches
    whatever follows; stems and short terms allow no edit.
    """

    def __init__(self, lexicon: list[str], remembered: int = 1_000_000):
        super().__init__()
        self.remembered = remembered
        self.children: list[dict[str, int]] = [{}, {}]
        self.ends: dict[int, str] = {}
        for term in lexicon:
            node = int(term[-1] != "*" and len(term) >= FUZZY_LETTERS)  # the root of terms that allow edits is 1
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._with_skips({(0, 1), (1, 0)})

    def _with_skips(self, state: set[tuple[int, int]]) -> frozenset:
        """Add the nodes that a missing letter reaches."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _move(self, state: frozenset, letter: str) -> frozenset:
        after = {(self.children[node][letter], edits) for node, edits in state if letter in self.children[node]}
        for node, edits in state:
            if not edits:  # a surplus letter, or a wrong one
                after |= {(node, 1)} | {(child, 1) for child in self.children[node].values()}
            elif self.ends.get(node, "").endswith("*"):
                after.add((node, edits))
        return self._with_skips(after)

    def __missing__(self, word: str) -> tuple[str, int] | None:
        state = self.start
        for letter in word:
            key = state, letter
            state = self.moves.get(key)
            if state is None:
                if len(self.moves) >= self.remembered:
                    self.moves.clear()
                state = self.moves[key] = self._move(*key)
            if not state:
                break
        terms = ((self.ends[node], edits) for node, edits in state if node in self.ends)
        found = [(edits if term[-1] != "*" and len(term) >= FUZZY_LETTERS else 0, term) for term, edits in terms]
        best = min(found, default=None)
        if len(self) >= self.remembered:
            self.clear()
        self[word] = match = best and (best[1], best[0])
        return match


def features(text: str | None, matcher: Matcher, weights: dict[str, float]) -> list[float]:
    """Weighted hits of a text, exact and misspelled, each inside and outside of quotations.

    A hit is quoted when quotation marks stand in its context on both sides.
    """
    text = (text or "").lower()
    sums = [0.0] * 4
    words = _WORDS.findall(text)
    if any(map(matcher.__getitem__, words)):
        for word in _WORDS.finditer(text):
            if match := matcher[word[0]]:
                start, end = word.span()
                quoted = bool(_QUOTES.search(text, max(0, start - CONTEXT), start) and _QUOTES.search(text, end, end + CONTEXT))
                sums[2 * match[1] + quoted] += weights[match[0]]
    return [float(np.log1p(s)) for s in sums] + [float(np.log1p(len(words)))]


def learn_lexicon(docs: DataFrame, most: int = 2000, least_documents: int = 4, purity: float = 0.95) -> dict[str, float]:
    """Words and stems that mark toxic documents, with the logarithm of their odds.

    ``docs`` has ``text`` and ``label``.  A term must stand in at least
    ``least_documents`` toxic documents, which make up ``purity`` of all that
    hold it.  Terms of more documents come first, longer ones among equals, up
    to ``most`` terms, as the lexicon goes to every task;
    a stem that an earlier one covers is left out.  Words stay beside the stems
    that cover them, as only they are also found misspelled.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(_WORDS.findall((text or "").lower()))
                found = [*words, *{w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())], ["term", "label"])

    counted = docs.select("text", "label").mapInArrow(terms, "term string, label int").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("documents"))
    marks = counted.where((F.col("toxic") >= least_documents) & (F.col("toxic") >= purity * F.col("documents")))
    lexicon: dict[str, float] = {}
    for row in marks.orderBy(F.desc("toxic"), F.desc(F.length("term")), "term").limit(most).collect():
        fuzzy = row.term[-1] != "*" and len(row.term) >= FUZZY_LETTERS
        if fuzzy or not any(row.term[:n] + "*" in lexicon for n in STEM_LETTERS):
            lexicon[row.term] = float(np.log((row.toxic + 0.5) / (row.documents - row.toxic + 0.5)))
    return lexicon


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, threshold: float = 0.3,
                    max_labels: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """Learn from labelled documents how likely a text is toxic, and score every document.

    Returns per document: ``id_col``, ``held_out`` (its fold gave no labels),
    ``score`` from 0 to 1 and ``predicted``.  A lexicon and the weights of
    its hits are learned from at most ``max_labels`` labelled documents outside
    fold ``held_out`` of ``folds``.  The weights come from a lexicon of four
    fifths of them, and the last fifth, whose terms it has not seen, sets how
    sure the scores are.  Scores depend on the whole text alone;
    null counts as empty.  Without labels every score lies near one half.
    """
    known = training_labels(labels, label_col, fold("doc_id", folds) == held_out, max_labels)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(known), F.col("id") == F.col("label_id")).select(
        "text", "label", (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("check"))

    def measure(lexicon: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(list(lexicon))
            for batch in batches:
                values = [features(text.as_py(), matcher, lexicon) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], ["id", "features"])
        return measured

    marks = 2 * F.col("label") + F.col("check").cast("int")
    rows = sample.select(marks.cast("bigint"), "text").mapInArrow(
        measure(learn_lexicon(sample.where("NOT check"))), "id bigint, features array<double>").collect()
    rows.sort()
    marked = np.array([r.id for r in rows], np.int64)
    network = Network(np.array([r.features for r in rows], float).reshape(len(rows), 5), marked >> 1, hidden=8, check=(marked & 1).astype(bool))

    measure_all = measure(learn_lexicon(sample))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in measure_all(batches):
            if batch.num_rows:
                x = np.array(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probabilities(x))], ["id", "score"])

    scores = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col)).mapInArrow(score, "id bigint, score double")
    return scores.select(F.col("id").alias(id_col), (fold("id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
