"""What the text classifiers share: bounded samples of labelled documents, and small numpy models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


def training_labels(labels: DataFrame, label_col: str, held_out: Column, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` labelled ids outside the held-out fold, as ``label_id`` and ``label``.

    The choice follows a hash of the id, so it is the same in every run.  An
    id with contradicting labels keeps the larger.
    """
    rows = labels.where(~held_out & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("label_id")).agg(
        F.max(label_col).cast("int").alias("label"))
    return rows.orderBy(F.xxhash64("label_id"), "label_id").limit(most)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Network:
    """Two layers: tanh units, then one logit, divided by a temperature that a validation part sets."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 80,
                 rate: float = 0.01, decay: float = 1e-4, seed: int = 7, check: np.ndarray | None = None):
        """``check`` marks the rows of the validation part; by default it is a random fifth."""
        rng = np.random.default_rng(seed)
        self.centre = features.mean(0) if len(features) else np.zeros(features.shape[1])
        self.spread = features.std(0) + 1e-6 if len(features) else np.ones(features.shape[1])
        self.weights = [rng.normal(size=(features.shape[1], hidden)) / np.sqrt(features.shape[1]), np.zeros(hidden),
                        rng.normal(size=hidden) / np.sqrt(hidden), np.zeros(1)]
        self.temperature = 1.0
        if not len(features):
            return
        order = rng.permutation(len(features))
        if check is None:
            check, train = order[:len(order) // 5], order[len(order) // 5:]
        else:
            check, train = order[check[order]], order[~check[order]]
        x, y = (features - self.centre) / self.spread, labels.astype(float)
        steps = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        t = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(train), max(1, len(train) // 256)):
                t += 1
                self._step(x[rows], y[rows], steps, t, rate, decay)
        if len(check):
            logits = self._logits(x[check])
            temperatures = np.geomspace(0.25, 8, 61)
            losses = [np.logaddexp(0, np.where(y[check] > 0, -logits, logits) / k).mean() for k in temperatures]
            self.temperature = float(temperatures[int(np.argmin(losses))])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(x @ w1 + b1) @ w2 + b2[0]

    def _step(self, x, y, steps, t, rate, decay) -> None:
        """One step of Adam down the gradient of the log loss."""
        w1, b1, w2, b2 = self.weights
        units = np.tanh(x @ w1 + b1)
        error = (sigmoid(units @ w2 + b2[0]) - y) / len(y)
        back = error[:, None] * w2 * (1 - units ** 2)
        gradients = [x.T @ back + decay * w1, back.sum(0), units.T @ error + decay * w2, np.array([error.sum()])]
        for weight, gradient, (mean, square) in zip(self.weights, gradients, steps, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            weight -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._logits((features - self.centre) / self.spread) / self.temperature)
