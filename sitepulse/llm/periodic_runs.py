"""Stretches of a text that repeat with a period, and texts without the repeats.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, that is at least four periods long, and that no neighbouring word
extends. Every run starts a Lyndon word of its period's length, in the order
of the words or in the opposite one. So the longest Lyndon word at each
place gives all candidates; each is extended both ways by longest common
extensions, which are lowest common ancestors in the suffix trees of the words
and of their reversal. Ukkonen's method builds the trees, and range minima over
an Euler tour answer any ancestor at once.

Each five words of a run come again within it. Places where that fails are
cut out beforehand, which leaves little of an ordinary text and loses no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from .batches import add_columns, encoded, hashed_words, scrambled

#: Shortest run in words, and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

_PASSAGE = 5
#: White space as a space; other bytes stay as they are.
_WHITE = bytes(32 if 9 <= b <= 13 else b for b in range(256))
#: Words that share one pair of trees, unless one stretch has more.
_TOGETHER = 50_000


def repeating_stretches(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) that hold every run of ``words``, where ``text`` numbers the text of each word.

    A passage of five words stays while it comes again in its stretch; what
    stays in a row is a stretch of the next round.
    """
    if len(words) < LEAST_WORDS:
        return []
    passage = words[: 1 - _PASSAGE].copy()
    for i in range(1, _PASSAGE):
        passage = scrambled(passage * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - _PASSAGE + 1 + i])
    at = np.flatnonzero(text[: 1 - _PASSAGE] == text[_PASSAGE - 1 :])
    stretch = text[at].astype(np.uint64)
    while len(at):
        keys = scrambled(passage[at] ^ scrambled(stretch + np.uint64(1)))
        ordered = np.sort(keys)
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        found = np.searchsorted(again, keys)
        stays = again[np.minimum(found, len(again) - 1)] == keys if len(again) else np.zeros(len(keys), bool)
        before, at = len(at), at[stays]
        stretch = np.cumsum(np.diff(at, prepend=-2) != 1).astype(np.uint64) + (stretch[stays] << np.uint64(32))
        if len(at) == before:
            break
    edges = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    # Passages of two texts never follow each other: the last four words of a text start none.
    return [(int(at[a]), int(at[b - 1]) + _PASSAGE) for a, b in zip(edges, [*edges[1:], len(at)])]


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers below ``most`` whose last one occurs once."""

    def __init__(self, word: list[int], most: int):
        self.size, self.most = size, most = len(word), most
        # Node 0 is the root. Edges are found by upper node * most + first number. Leaves have a suffix, others a depth.
        self.child: dict[int, int] = {}
        self.suffix, self.depth = [-1], [0]
        start, end, link = [0], [0], [0]
        child, suffix, depth = self.child, self.suffix, self.depth
        node = edge = length = waiting = 0
        for i, c in enumerate(word):
            waiting += 1
            last = 0
            while waiting:
                if not length:
                    edge = i
                key = node * most + word[edge]
                down = child.get(key)
                if down is None:
                    child[key] = len(start)
                    if last:
                        link[last] = node
                    last = 0
                else:
                    first = start[down]
                    span = end[down] - first
                    if length >= span:
                        edge, length, node = edge + span, length - span, down
                        continue
                    if word[first + length] == c:
                        if last:
                            link[last] = node
                        length += 1
                        break
                    split = len(start)
                    start.append(first)
                    end.append(first + length)
                    link.append(0)
                    suffix.append(-1)
                    depth.append(waiting - 1)
                    child[key] = split
                    start[down] = first + length
                    child[split * most + word[first + length]] = down
                    child[split * most + c] = split + 1
                    if last:
                        link[last] = split
                    last = split
                start.append(i)
                end.append(size)
                link.append(0)
                suffix.append(i - waiting + 1)
                depth.append(0)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - waiting + 1

    def tour(self) -> tuple[np.ndarray, "RangeMinimum"]:
        """Ranks of the suffixes in order, and the depths along an Euler tour of the tree.

        The tour holds the length of each suffix at twice its rank and, between
        two suffixes, that of their deepest common ancestor.
        """
        keys = np.fromiter(self.child.keys(), np.int64, len(self.child))
        order = np.argsort(keys)
        downs = np.fromiter(self.child.values(), np.int64, len(self.child))[order].tolist()
        begin = np.searchsorted(keys[order], np.arange(len(self.suffix) + 1) * self.most).tolist()
        suffix, depth = self.suffix, self.depth
        leaves: list[int] = []
        between: list[int] = []
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                between.append(~node)
            elif suffix[node] >= 0:
                leaves.append(suffix[node])
            else:
                first, last = begin[node], begin[node + 1] - 1
                stack.append(downs[last])
                again = ~depth[node]
                while last > first:
                    last -= 1
                    stack += (again, downs[last])
        depths = np.empty(2 * self.size - 1, np.int32)
        depths[::2] = self.size - np.array(leaves)
        depths[1::2] = between
        rank = np.empty(self.size, np.int64)
        rank[leaves] = np.arange(self.size)
        return rank, RangeMinimum(depths)


class RangeMinimum:
    """Least values of any ranges of an array, from those of ranges of each power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            half = 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value of each range from ``first`` to ``last``, both included."""
        out = np.empty(len(first), np.int64)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.levels[k][first[of]], self.levels[k][last[of] - 2**k + 1])
        return out


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank, or the end."""
    out, waiting = [len(ranks)] * len(ranks), []
    for i, r in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > r:
            out[waiting.pop()] = i
        waiting.append(i)
    return np.array(out)


def _runs(words: list[int], most: int) -> np.ndarray:
    """(start, length, period) of every run of ``words``, numbers below ``most`` of which the last one occurs once."""
    size = len(words)
    rank, after = SuffixTree(words, most).tour()
    # Suffixes of the reversal stand for what comes before a place; the last word ends it too.
    rank_back, before = SuffixTree([*reversed(words[:-1]), words[-1]], most).tour()

    def common(rank: np.ndarray, minima: RangeMinimum, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return minima.least(2 * np.minimum(rank[a], rank[b]), 2 * np.maximum(rank[a], rank[b]))

    place = np.arange(size)
    found = []
    for ordered in (rank, -rank):
        # The longest Lyndon word at a place ends before the next smaller suffix.
        period = _next_smaller(ordered.tolist()) - place
        i = place[place + period < size]
        q = period[i]
        later = common(rank, after, i, i + q)
        earlier = np.zeros(len(i), np.int64)
        earlier[i > 0] = common(rank_back, before, size - 1 - i[i > 0], size - 1 - i[i > 0] - q[i > 0])
        length = earlier + q + later
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.stack([i - earlier, length, q], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def find_runs(texts: list[list[bytes]], stretches: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start and period, given the (text, start, end) of stretches that hold them all."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    waiting: list[tuple[int, int, int]] = []
    size = 0
    for i, stretch in enumerate(stretches):
        waiting.append(stretch)
        size += stretch[2] - stretch[1]
        if size >= _TOGETHER or i == len(stretches) - 1:
            numbers: dict[bytes, int] = {}
            words: list[int] = []
            begins = []
            for separator, (text, start, end) in enumerate(waiting):
                begins.append(len(words))
                words += [numbers.setdefault(w, len(waiting) + len(numbers)) for w in texts[text][start:end]]
                words.append(separator)
            runs = _runs(words, len(waiting) + len(numbers))
            for run, of in zip(runs.tolist(), np.searchsorted(begins, runs[:, 0], side="right") - 1):
                text, start, _ = waiting[of]
                found[text].append((run[0] - begins[of] + start, run[1], run[2]))
            waiting, size = [], 0
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > done:
            kept += words[done:start]
            done = end
    return kept + words[done:]


def mark_runs(documents: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with ``runs``, the start, length and period of each in words, and ``collapsed``.

    Words are parted by white space. ``collapsed`` is the text without the words
    that repeat a run's first period, joined by single spaces. A null text has
    no words and, like an empty one, no runs and an empty ``collapsed``. A text
    is handled whole, so its words must fit in a task's memory.
    """

    def start():
        def compute(batch):
            out: dict[str, list] = {"runs": [], "collapsed": []}
            for texts in _parts(batch):
                hashes = list(hashed_words(texts, _WHITE))
                counts = [len(h) for h in hashes]
                begins = np.cumsum([0, *counts])
                stretches = repeating_stretches(np.concatenate(hashes), np.repeat(np.arange(len(texts)), counts))
                of = np.searchsorted(begins, [a for a, _ in stretches], side="right") - 1
                words = [text.split() for text in texts]
                inner = [(int(t), a - int(begins[t]), b - int(begins[t])) for t, (a, b) in zip(of, stretches)]
                for all_words, runs in zip(words, find_runs(words, inner)):
                    out["runs"].append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                    out["collapsed"].append(b" ".join(without_repeats(all_words, runs)).decode())
            return out

        return compute

    return add_columns(documents, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", start, drop)


def _parts(batch, together: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts of a batch, some megabytes at a time."""
    held: list[bytes] = []
    size = 0
    for text in encoded(batch):
        held.append(text)
        size += len(text)
        if size >= together:
            yield held
            held, size = [], 0
    if held:
        yield held
