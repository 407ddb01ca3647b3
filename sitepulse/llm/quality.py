"""Quality scores from boosted trees over document statistics.

Statistics of a text (character mix, word lengths, repetition, line shape)
are cut into histogram bins, and trees are grown on the gradients summed per
bin. A fitted model is three arrays, so scoring walks all trees for a whole
batch with numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns, encoded, labelled_sample

_UPPER, _LOWER, _DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
_MARKS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~!", np.uint8)
_STOPS = np.frombuffer(b".,;:?'\"-()", np.uint8)
#: How many numbers describe a text.
STATISTICS = 16


def statistics(text: bytes) -> list[float]:
    """Numbers that describe the form of a text, all 0 for an empty one."""
    words, lines = text.split(), text.split(b"\n")
    if not words:
        return [0.0] * STATISTICS
    size, count = len(text), len(words)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(1, int(seen[_UPPER].sum() + seen[_LOWER].sum()))
    lengths = np.fromiter(map(len, words), np.int64, count)
    return [
        np.log1p(size),
        np.log1p(count),
        seen[_UPPER].sum() / letters,
        seen[_DIGITS].sum() / size,
        seen[_MARKS].sum() / count,
        seen[_MARKS].max() / count,
        seen[_STOPS].sum() / count,
        seen[128:].sum() / size,
        float(lengths.mean()),
        float(lengths.std()),
        len(set(words)) / count,
        len(set(words)) / count**0.8,
        sum(map(eq, words, words[1:])) / count,
        len(lines) / count,
        len(set(lines)) / len(lines),
        len(set(zip(words, words[1:], words[2:]))) / count,
    ]


@dataclass
class BoostedTrees:
    """Complete binary trees: node n splits to 2n+1 (value <= cut) and 2n+2."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        depth = int(np.log2(self.leaf.shape[1])) if self.leaf.size else 0
        at = np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > cut[node])
            total += leaf[node - (2**depth - 1)]
        return 1 / (1 + np.exp(-total))


def grow(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
    rate: float = 0.15, smooth: float = 1.0,
) -> BoostedTrees:
    """Fit trees to 0/1 labels by their logistic gradients, summed per histogram bin."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature, cut, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not len(labels) or labels.min() == labels.max():
        return BoostedTrees(base, feature[:0], cut[:0], leaf[:0])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    width = rows.shape[1]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, rows.T)], 1)
    cells = binned + bins * np.arange(width)
    total = np.full(len(labels), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - labels, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            keys = (cells + (node - first)[:, None] * bins * width).ravel()
            shape = (nodes, width, bins)
            g, h = (
                np.bincount(keys, np.repeat(v, width), nodes * width * bins).reshape(shape).cumsum(2)
                for v in (slope, bend)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for n in range(nodes):
                f, b = divmod(int(best[n]), bins)
                if gain[n, f, b] > 1e-6 and b < len(edges[f]):
                    feature[tree, first + n], cut[tree, first + n] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > cut[tree, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, bend))
        leaf[tree] = -rate * g / (h + smooth)
        total += leaf[tree, node - inner]
    return BoostedTrees(base, feature, cut, leaf)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 20_000) -> BoostedTrees:
    """Trees fitted to ``labels.quality`` over a sample of at most ``rows`` labelled keys.

    Statistics are computed on the executors; only those of the sample, one
    row per key, reach the driver. Without labels, or with one kind of label
    only, the model gives every text the same score.
    """
    sample = add_columns(
        labelled_sample(documents, labels, "quality", rows), "stats array<double>",
        lambda: lambda batch: {"stats": [statistics(text) for text in encoded(batch)]}, drop=("text",),
    )
    found = sample.groupBy("doc_id").agg(F.min(F.struct("stats", "label")).alias("row")).select("row.*").collect()
    order = sorted((tuple(r.stats), r.label) for r in found)
    return grow(np.array([r[0] for r in order]).reshape(len(order), STATISTICS), np.array([r[1] for r in order], float))


def score_quality(documents: DataFrame, model: BoostedTrees, drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on)."""

    def start():
        def compute(batch):
            score = model.score(np.array([statistics(text) for text in encoded(batch)]))
            return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

        return compute

    return add_columns(documents, "score double, predicted int", start, drop)
