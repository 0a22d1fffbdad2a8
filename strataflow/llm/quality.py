"""Quality classifier: a generalised additive model with pairwise interactions.

Cyclic boosting goes over the features again and again and fits a shallow tree to
what is still unexplained. Trees on binned features only add to lookup tables, so
the model ends as one table per feature and one per chosen pair of features, which
can be read and plotted. A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.samples import first_by_hash

FEATURES = ["log_chars", "word_length", "upper", "digits", "stops", "symbols", "pipes", "distinct_words", "next_same",
            "distinct_triples", "distinct_lines", "line_words", "short_words", "longest_word"]
# Classes of bytes: 1 upper case, 2 digits, 3 full stops and commas, 4 other ASCII signs, 5 bars.
BYTE_CLASS = np.zeros(256, dtype=np.uint8)
BYTE_CLASS[[*b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{}~"]] = 4
BYTE_CLASS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
BYTE_CLASS[[*b"0123456789"]] = 2
BYTE_CLASS[[*b".,"]] = 3
BYTE_CLASS[[*b"|"]] = 5


def text_statistics(text: str | None) -> list[float]:
    """The values of FEATURES for a whole text (all but the first are 0 without words)."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return [float(np.log1p(len(text)))] + [0.0] * (len(FEATURES) - 1)
    signs = np.bincount(BYTE_CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=6) / max(1, len(text))
    lines = [x for x in text.split("\n") if x.strip()]
    lengths = list(map(len, words))
    return [float(np.log1p(len(text))), sum(lengths) / n, signs[1], signs[2], signs[3], signs[4], signs[5], len(set(words)) / n,
            sum(map(str.__eq__, words, words[1:])) / n, len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2),
            len(set(lines)) / len(lines), n / len(lines), sum(x <= 3 for x in lengths) / n, float(max(lengths))]


@dataclass(frozen=True)
class AdditiveModel:
    """``edges``: bin edges per feature; ``tables``: an entry per bin; ``pairs``: tables
    over the coarse bins of two features."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities for rows of features."""
        z = np.full(len(x), self.bias)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            z += table[np.searchsorted(edges, x[:, j], side="right")]
        rough = {j: np.searchsorted(self.coarse[j], x[:, j], side="right") for pair in self.pairs for j in pair}
        for (i, j), table in self.pairs.items():
            z += table[rough[i], rough[j]]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf value per bin of a tree on one binned feature (g: gradient, h: curvature per bin)."""
    value = np.full(len(g), _leaf(g.sum(), h.sum()))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        right_g, right_h = g.sum() - left_g, h.sum() - left_h
        gain = np.where((left_h > 1) & (right_h > 1), left_g * _leaf(left_g, left_h) + right_g * _leaf(right_g, right_h), -np.inf)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g.sum() * _leaf(g.sum(), h.sum()) + 1e-6:
            value = np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return value


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts each of two binned features once."""
    def parts(a: np.ndarray) -> np.ndarray:
        low = a.cumsum(0).cumsum(1)
        top, left = low[:-1, -1:], low[-1:, :-1]
        both = low[:-1, :-1]
        return np.stack([both, top - both, left - both, low[-1, -1] - top - left + both])

    g4, h4 = parts(g), parts(h)
    gain = (g4 * _leaf(g4, h4)).sum(axis=0)
    if not gain.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaves = _leaf(g4[:, i, j], h4[:, i, j])
    value = np.empty_like(g)
    value[: i + 1, : j + 1], value[: i + 1, j + 1:], value[i + 1:, : j + 1], value[i + 1:, j + 1:] = leaves
    return float(gain[i, j]), value


def train(x: np.ndarray, y: np.ndarray, cycles: int = 150, rate: float = 0.1, depth: int = 2, n_pairs: int = 8) -> AdditiveModel:
    """Fit the tables to features ``x`` and labels ``y`` (0 or 1); without rows every score is 0.5."""
    n, k = x.shape
    share = np.clip((y.sum() + 0.5) / (n + 1), 0.001, 0.999)
    edges, coarse = ([np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for j in range(k)] for bins in (48, 8))
    bins, rough = ([np.searchsorted(e[j], x[:, j], side="right") for j in range(k)] for e in (edges, coarse))
    tables = [np.zeros(len(e) + 1) for e in edges]
    bias = float(np.log(share / (1 - share)))
    z = np.full(n, bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return y - p, p * (1 - p)

    for _ in range(cycles if n else 0):
        for j in range(k):
            g, h = slopes()
            size = len(tables[j])
            step = rate * _tree(np.bincount(bins[j], g, size), np.bincount(bins[j], h, size), depth)
            tables[j] += step
            z += step[bins[j]]

    def best(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cell = rough[i] * shape[1] + rough[j]
        g, h = slopes()
        return _quadrants(np.bincount(cell, g, shape[0] * shape[1]).reshape(shape), np.bincount(cell, h, shape[0] * shape[1]).reshape(shape))

    chosen = sorted(combinations(range(k), 2), key=lambda pair: -best(*pair)[0])[:n_pairs] if n else []
    pairs = {(i, j): np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in chosen}
    for _ in range(cycles // 3):
        for (i, j), table in pairs.items():
            step = rate * best(i, j)[1]
            table += step
            z += step[rough[i], rough[j]]
    return AdditiveModel(bias, edges, tables, coarse, pairs)


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                max_rows: int = 20_000) -> AdditiveModel:
    """Train on at most ``max_rows`` labelled documents, fixed by a hash of the id.

    Only their features reach the driver, never their texts.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    chosen = F.broadcast(first_by_hash(known, id_col, max_rows))

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics(texts)))

    rows = docs.select(id_col, text_col).join(chosen, id_col).select(id_col, "label", statistics(text_col).alias("x")).orderBy(id_col, "x").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return train(x, rows["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with ``score_col``, the probability that the whole
    text is of good quality, added (or replaced)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series(shared.value.score(_statistics(t)))

    return docs.withColumn(score_col, score(F.col(text_col)))
