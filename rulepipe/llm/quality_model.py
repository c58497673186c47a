"""A quality classifier: gradient-boosted trees over statistics of whole documents.

Trees are grown on histograms of binned statistics and kept as complete binary trees in flat arrays,
so scoring a block of documents is one table lookup per tree level for all trees and rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from rulepipe.llm.arrays import Texts, lists, map_texts
from rulepipe.llm.quality_rules import MEASURES, measure

#: The classifier is fitted on at most so many labelled documents, those whose id hashes lowest.
MAX_TRAINING_ROWS = 20_000


def statistics(texts: Texts) -> np.ndarray:
    """One row per text: shares of its words, lines, letters and characters."""
    m = {name: x.astype(np.float64) for name, x in zip(MEASURES, measure(texts))}
    words, lines, chars, letters = (np.maximum(m[k], 1) for k in ("n_words", "n_lines", "word_chars", "n_letters"))
    return np.stack(
        [
            np.log1p(m["n_words"]),
            m["word_chars"] / words,
            m["n_symbols"] / words,
            m["n_dup_lines"] / lines,
            m["n_repeat_words"] / words,
            m["n_stuttered"] / words,
            m["n_letters"] / chars,
            m["n_upper"] / letters,
            m["n_digits"] / chars,
            m["n_words"] / lines,
            np.log1p(m["n_lines"]),
        ],
        axis=1,
    )


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: node i has the children 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 2.0) -> BoostedTrees:
        """Logistic loss; each leaf's hessian sum is shrunk by `least`."""
        share = min(max(float(y.mean()), 1e-3), 1 - 1e-3) if len(y) else 0.5
        base = float(np.log(share / (1 - share)))
        inner = (1 << depth) - 1
        features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        leaves = np.zeros((trees, 1 << depth))
        if not len(y) or y.min() == y.max():
            return cls(features, thresholds, leaves, base)
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
        width, flat = bins, np.arange(x.shape[1]) * bins
        raw = np.full(len(y), base)
        for tree in range(trees):
            p = 1 / (1 + np.exp(-raw))
            gradient, hessian, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(depth):
                first, count = (1 << level) - 1, 1 << level
                cells = ((node - first)[:, None] * x.shape[1] * width + flat + binned).ravel()
                g, h = (np.bincount(cells, np.repeat(v, x.shape[1]), count * x.shape[1] * width).reshape(count, x.shape[1], width) for v in (gradient, hessian))
                left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
                all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
                gain = left_g**2 / (left_h + least) + (all_g - left_g) ** 2 / (all_h - left_h + least) - all_g**2 / (all_h + least)
                best = gain.reshape(count, -1).argmax(axis=1)
                for i, (feature, cut) in enumerate(zip(best // width, best % width)):
                    if gain[i, feature, cut] > 1e-9 and cut < len(edges[feature]):
                        features[tree, first + i], thresholds[tree, first + i] = feature, edges[feature][cut]
                node = 2 * node + 1 + (x[np.arange(len(y)), features[tree, node]] > thresholds[tree, node])
            leaf = node - inner
            leaves[tree] = rate * np.bincount(leaf, gradient, 1 << depth) / (np.bincount(leaf, hessian, 1 << depth) + least)
            raw += leaves[tree][leaf]
        return cls(features, thresholds, leaves, base)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(x), len(trees)), np.int64)
        inner = self.features.shape[1]
        while inner:
            node = 2 * node + 1 + (np.take_along_axis(x, self.features[trees, node], axis=1) > self.thresholds[trees, node])
            inner >>= 1
        return 1 / (1 + np.exp(-self.base - self.leaves[trees, node - self.features.shape[1]].sum(axis=1)))


def train(documents: DataFrame, labels: DataFrame, label: str, use: Column, doc_id: str = "doc_id", text: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit on at most `max_rows` documents that have a label and for which `use` (over the labels) holds.

    Rows with a null label are left out. Without any labelled row, or with one class alone, every
    document gets the same score.
    """
    chosen = labels.where(use & F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("y"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "y").limit(max_rows)
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    collected = map_texts(rows, _as_lists, [StructField("x", ArrayType(DoubleType()))], keep=["id", "y"]).toPandas().sort_values("id")
    x = np.array(collected["x"].tolist(), np.float64)
    return BoostedTrees.fit(x, collected["y"].to_numpy(np.float64))


def _as_lists(texts: Texts) -> list[pa.Array]:
    x = statistics(texts)
    return [lists(np.full(len(x), x.shape[1]), pa.array(x.ravel()))]


def score_quality(documents: DataFrame, model: BoostedTrees, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Adds score, the probability that a document is good; null and empty texts count as 0 words."""
    return map_texts(documents, lambda texts: [model.predict(statistics(texts))], [StructField("score", DoubleType())], text, list(keep))
