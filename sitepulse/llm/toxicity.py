"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over every term of
the examples. Terms that stand out in toxic examples weigh more, so a few
insults count in a long text; no term is left out. Each text is compared with
all examples, hence the neighbours are exact. The votes of the neighbours,
weighted by similarity, give a share of toxic ones. Toxic texts have many clean
neighbours too, so the share is calibrated: every example is judged by the
others, and a logistic curve fitted to that turns shares into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import ALPHANUMERIC, add_columns, encoded, hashed_words, labelled_sample

#: Terms in the most examples, whose weights are kept as a full table: one matrix product beats their long lists.
COMMON = 256
#: Texts compared at once.
_TOGETHER = 64

Terms = tuple[np.ndarray, np.ndarray]


def count_terms(texts: Iterable[bytes]) -> Iterator[Terms]:
    """The distinct terms of each text as ordered 64-bit hashes, and how often each occurs."""
    for hashes in hashed_words(texts, ALPHANUMERIC):
        yield np.unique(hashes, return_counts=True)


class ExampleIndex:
    """Labelled examples by term; equal vectors are one entry with all their votes.

    ``curve`` holds slope and offset of the logistic curve that makes a score of a share.

    ``examples`` are (doc_id, label, terms, counts) with the bytes of 64-bit
    hashes and of 32-bit counts.
    """

    curve = (1.0, 0.0)

    def __init__(self, examples: Iterable[tuple[int, int, bytes, bytes]]):
        votes: dict[tuple[bytes, bytes], list[int]] = {}
        for doc_id, label, terms, counts in examples:
            entry = votes.setdefault((terms, counts), [0, 0, doc_id])
            entry[0] += label
            entry[1] += 1
            entry[2] = min(entry[2], doc_id)
        toxic, count = np.array([v[:2] for v in votes.values()], np.int64).reshape(-1, 2).sum(0)
        self.rate = (toxic + 0.5) / (count + 1)
        without = votes.pop((b"", b""), [0, 0, 0])
        self.without = float((without[0] + self.rate) / (without[1] + 1))
        entries = sorted(votes.items(), key=lambda e: e[1][2])
        votes.clear()
        self.votes = np.array([v for _, v in entries], np.int64).reshape(-1, 3)
        self.entries = {xxhash.xxh3_128_digest(t + c): i for i, ((t, c), _) in enumerate(entries)}
        self.size = len(entries)

        rows = np.repeat(np.arange(self.size, dtype=np.int32), [len(c) // 4 for (_, c), _ in entries])
        hashes = np.frombuffer(b"".join(t for (t, _), _ in entries), np.uint64)
        counts = np.frombuffer(b"".join(c for (_, c), _ in entries), np.int32)
        del entries
        order = np.argsort(hashes, kind="stable")
        hashes, counts, self.rows = hashes[order], counts[order], rows[order]
        del order, rows
        self.starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        self.ends = np.append(self.starts[1:], len(hashes))[: len(self.starts)]
        self.terms = hashes[self.starts]
        del hashes
        self.weights = self._weigh(toxic, count)
        self.held = (1 + np.log(counts)) * np.repeat(self.weights, self.ends - self.starts)
        self.held /= np.sqrt(np.bincount(self.rows, self.held**2, self.size))[self.rows]
        self.common = np.argsort(self.starts - self.ends, kind="stable")[:COMMON]

    def _weigh(self, toxic: int, count: int) -> np.ndarray:
        """Inverse document frequency, raised by how far a term's toxic share lies above chance (root of chi-square)."""
        bad, seen = (np.add.reduceat(self.votes[self.rows, i], self.starts).astype(float) for i in (0, 1))
        clean = count - toxic
        gap = np.maximum(bad * clean - (seen - bad) * toxic, 0.0)
        apart = gap * np.sqrt(count / (seen * np.maximum(count - seen, 1) * max(clean, 1) * max(toxic, 1)))
        return np.log((1 + count) / seen) * (1 + apart)

    @cached_property
    def table(self) -> np.ndarray:
        """Weights of the common terms in every entry."""
        made = np.zeros((len(self.common), self.size))
        for i, t in enumerate(self.common):
            made[i, self.rows[self.starts[t] : self.ends[t]]] = self.held[self.starts[t] : self.ends[t]]
        return made

    def known(self, found: Terms) -> Terms:
        """Places of a text's indexed terms, and their weights in its vector."""
        hashes, counts = found
        at = np.searchsorted(self.terms, hashes)
        is_known = at < len(self.terms)
        is_known[is_known] = self.terms[at[is_known]] == hashes[is_known]
        at = at[is_known]
        weights = (1 + np.log(counts[is_known])) * self.weights[at]
        return at, weights / np.sqrt((weights**2).sum()) if len(at) else weights

    def similarities(self, texts: list[Terms]) -> np.ndarray:
        """Cosine of each text, as given by ``known``, with every entry."""
        place = np.full(len(self.terms), -1, np.int32)
        place[self.common] = np.arange(len(self.common))
        wide = np.zeros((len(texts), len(self.common)))
        for i, (at, weights) in enumerate(texts):
            is_common = place[at] >= 0
            wide[i, place[at[is_common]]] = weights[is_common]
        scores = wide @ self.table
        for score, (at, weights) in zip(scores, texts):
            rare = place[at] < 0
            starts, ends = self.starts[at[rare]], self.ends[at[rare]]
            if len(starts):
                parts = [slice(s, e) for s, e in zip(starts.tolist(), ends.tolist())]
                held = np.concatenate([self.held[p] for p in parts]) * np.repeat(weights[rare], ends - starts)
                score += np.bincount(np.concatenate([self.rows[p] for p in parts]), held, self.size)
        return scores

    def vote(self, score: np.ndarray, k: int, own: tuple[int, int] | None = None) -> tuple[float, list[int]]:
        """Share of toxic votes among the ``k`` most similar entries, and the keys of their examples.

        Ties go to the earlier entry; entries without a common term have no
        vote. ``own``, an entry and a label, is one vote that does not count.
        """
        votes = self.votes[:, :2]
        if own:
            entry, label = own
            votes = votes.copy()
            votes[entry] -= (label, 1)
            score[entry] *= votes[entry, 1] > 0
        least = np.partition(score, self.size - k)[self.size - k] if self.size > k else 0.0
        near = np.flatnonzero((score > 0) & (score >= least - 1e-12))
        close = np.round(score[near], 12)
        first = np.lexsort((near, -close))[:k]
        near, close = near[first], close[first] ** 2
        toxic, count = close @ votes[near, 0] + self.rate, close @ votes[near, 1] + 1
        return float(toxic / count), self.votes[near, 2].tolist()

    def score(self, share: float) -> float:
        """The probability that a text with this share of toxic votes is toxic."""
        slope, offset = self.curve
        return float(1 / (1 + np.exp(-slope * np.log(share / (1 - share)) - offset)))


def fit_curve(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve over the log-odds of ``shares`` that fits ``labels`` best.

    Newton's steps; a weak pull towards slope 1 and offset 0 keeps them finite
    where shares part the labels without error.
    """
    x = np.stack([np.log(shares / (1 - shares)), np.ones(len(shares))], axis=1)
    start = at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (labels - p) - (at - start))
        at = at + step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return (float(at[0]), float(at[1])) if at[0] > 0 else (1.0, 0.0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 20_000, k: int = 15, judged: int = 5_000) -> ExampleIndex:
    """An index of every term of at most ``rows`` labelled examples, calibrated for votes of ``k`` neighbours.

    The curve has two numbers to fit, for which ``judged`` examples, picked by hash, are enough.
    """
    sample = labelled_sample(documents, labels, "toxic", rows)

    def count(batch):
        found = [*count_terms(encoded(batch))]
        return {"terms": [t.tobytes() for t, _ in found], "counts": [c.astype(np.int32).tobytes() for _, c in found]}

    examples = (
        add_columns(sample, "terms binary, counts binary", lambda: count, drop=("text",))
        .groupBy("doc_id").agg(F.min(F.struct("label", "terms", "counts")).alias("row")).select("doc_id", "row.*").checkpoint()
    )
    index = ExampleIndex((r.doc_id, r.label, bytes(r.terms), bytes(r.counts)) for r in examples.toLocalIterator())
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def judge():
        index = shared.value

        def compute(batch):
            shares = [None] * batch.num_rows
            rows = [*zip(*(batch.column(c).to_pylist() for c in ("label", "terms", "counts")))]
            for first in range(0, len(rows), _TOGETHER):
                part = [(label, t, c) for label, t, c in rows[first : first + _TOGETHER]]
                known = [index.known((np.frombuffer(t, np.uint64), np.frombuffer(c, np.int32))) for _, t, c in part]
                for i, ((label, t, c), score) in enumerate(zip(part, index.similarities(known))):
                    if t:
                        shares[first + i] = index.vote(score, k, (index.entries[xxhash.xxh3_128_digest(t + c)], label))[0]
            return {"share": shares}

        return compute

    picked = examples.orderBy(F.xxhash64("doc_id", "label"), "doc_id").limit(judged).select("label", "terms", "counts")
    shares = add_columns(picked.repartition(8), "share double", judge, drop=("terms", "counts"))
    # Two numbers for each of the judged examples.
    found = shares.where("share is not null").toPandas()
    shared.destroy()  # scoring sends the index again, with its curve
    if len(found):
        index.curve = fit_curve(found["share"].to_numpy(), found["label"].to_numpy())
    return index


def score_toxicity(documents: DataFrame, index: ExampleIndex, k: int = 15, drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with ``score``, ``predicted`` (1 from 0.5 on) and ``evidence``, the nearest examples' keys.

    A text without any indexed term, the empty one included, gets the toxic
    share of the examples that have none either.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def start():
        index = shared.value
        known: dict[bytes, tuple[float, list[int]]] = {}

        def judge(waiting: dict[bytes, Terms]) -> None:
            for key, score in zip(waiting, index.similarities([*waiting.values()])):
                share, evidence = index.vote(score, k)
                known[key] = index.score(share), evidence
            waiting.clear()

        def compute(batch):
            if len(known) > 100_000:
                known.clear()
            keys, waiting = [], {}
            for terms, counts in count_terms(encoded(batch)):
                key = xxhash.xxh3_128_digest(terms.tobytes() + counts.tobytes())
                keys.append(key)
                if key not in known and key not in waiting:
                    text = index.known((terms, counts))
                    if len(text[0]):
                        waiting[key] = text
                    else:
                        known[key] = index.without, []
                if len(waiting) == _TOGETHER:
                    judge(waiting)
            judge(waiting)
            found = [known[key] for key in keys]
            return {
                "score": [s for s, _ in found], "predicted": [int(s >= 0.5) for s, _ in found],
                "evidence": [e for _, e in found],
            }

        return compute

    return add_columns(documents, "score double, predicted int, evidence array<bigint>", start, drop)
