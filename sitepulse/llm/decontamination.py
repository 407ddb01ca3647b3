"""Benchmark passages in documents, found with suffix arrays over the documents.

Each batch of documents is one shard: its words become one sequence whose
suffixes are sorted, and every benchmark suffix is looked up by binary search
over the first ``window`` words. Overlapping finds of an item join into its
longest verbatim matches. A benchmark above ``block_bytes`` is searched in
several passes, so what a task holds stays bounded.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import ALPHANUMERIC, add_columns, encoded, hashed_words, set_aside


class SuffixArray:
    """Sorted suffixes, compared over their first ``depth`` ids; id 0 is a break that matches nothing."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids = np.concatenate([ids, np.zeros(depth, ids.dtype)]).astype(np.int64)
        rank, step = self.ids, 1
        self.order = np.argsort(rank, kind="stable")
        while step < depth:
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            pair = rank * (int(rank.max()) + 1 if len(rank) else 1) + after if step > 1 else rank * (2**31) + after
            self.order = np.argsort(pair, kind="stable")
            held = pair[self.order]
            rank = np.empty_like(rank)
            rank[self.order] = np.concatenate([[0], np.cumsum(held[1:] != held[:-1])])
            step *= 2
        self.order = self.order[self.order < len(ids)]

    def edge(self, queries: np.ndarray, after: bool) -> np.ndarray:
        """First place whose suffix is not below each query (or, with ``after``, is above it)."""
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.order))
        span = np.arange(queries.shape[1])
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(self.order) - 1)
            gap = self.ids[self.order[middle][:, None] + span] - queries
            first = (gap != 0).argmax(1)
            sign = np.sign(gap[np.arange(len(queries)), first])
            open_ = low < high
            below = (sign <= 0 if after else sign < 0) & open_
            high = np.where(open_ & ~below, middle, high)
            low = np.where(below, middle + 1, low)
        return low

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query number and position of every occurrence."""
        if not len(self.order) or not len(queries):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, high = self.edge(queries, False), self.edge(queries, True)
        count = high - low
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return np.repeat(np.arange(len(queries)), count), self.order[place]


class Passages:
    """All windows of one width: their words as ids and the items they come from."""

    def __init__(self, width: int, windows: dict[bytes, set[int]]):
        raw = np.array([np.frombuffer(w, np.uint64) for w in windows]).reshape(-1, width)
        self.width, self.words = width, np.unique(raw)
        self.queries = np.searchsorted(self.words, raw).astype(np.int64) + 1
        counts = [len(items) for items in windows.values()]
        self.first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.items = np.array([i for items in windows.values() for i in sorted(items)], np.int64)

    def find(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and start of each occurrence among documents laid end to end.

        Only stretches of ``width`` or more benchmark words can hold a window,
        so the other words are left out before sorting.
        """
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        cut = np.zeros(len(hashes) + 1, bool)
        cut[ends] = True
        cut[0] = True
        cut[:-1] |= ~known
        cut[1:] |= ~known
        edges = np.flatnonzero(cut)
        length = np.diff(edges, append=len(hashes))
        long = (length >= self.width) & np.append(known, False)[edges]
        starts, length = edges[long], length[long]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        total = length + 1
        origin = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total) + np.repeat(starts, total)
        ids = np.append(at, 0)[origin] + 1
        ids[np.cumsum(total) - 1] = 0
        query, place = SuffixArray(ids, self.width).find(self.queries)
        count = self.first[query + 1] - self.first[query]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return self.items[np.repeat(self.first[query], count) + within], np.repeat(origin[place], count)


def passages(texts: list[bytes], window: int) -> list[Passages]:
    """Windows of ``window`` words of each text, or the whole of a shorter one."""
    found: dict = defaultdict(lambda: defaultdict(set))
    for item, held in enumerate(hashed_words(texts, ALPHANUMERIC)):
        width = min(window, len(held))
        for i in range(len(held) - width + 1 if width else 0):
            found[width][held[i : i + width].tobytes()].add(item)
    return [Passages(width, windows) for width, windows in sorted(found.items())]


def joined(doc: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Finds of the same item in the same document whose windows follow each other word by word, as one.

    A passage that the item holds in one piece has a find at each of its
    windows; parts of the item that only meet in the document stay apart.
    """
    order = np.lexsort((end, start, item, doc))
    doc, item, start, end = doc[order], item[order], start[order], end[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return doc[first], item[first], start[first], end[last]


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 16_000_000,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``documents`` with ``n_words`` and ``matches``, the benchmark passages they hold.

    A match is (item_id, start, end) in words, end exclusive. Words are runs
    of 0-9, A-Z, a-z and non-ASCII characters, compared without ASCII case. A
    null or empty text or item has no words and matches nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    names = [f"_matches_{b}" for b in range(blocks)]
    found = documents.drop("n_words", "matches")
    for b, name in enumerate(names):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()
        found = _search(found, name, [r.item_id for r in rows], passages([r.text.encode() for r in rows], window),
                        drop if b == blocks - 1 else ())
    return found.withColumn("matches", F.flatten(F.array(*names))).withColumnRenamed(f"{names[-1]}_words", "n_words").drop(
        *names, *(f"{name}_words" for name in names[:-1])
    )


def _search(documents: DataFrame, name: str, ids: list[str | None], sets: list[Passages], drop: tuple[str, ...]) -> DataFrame:
    def start():
        def compute(batch):
            held = list(hashed_words(encoded(batch), ALPHANUMERIC))
            length = np.array([len(h) for h in held])
            ends, shard = np.cumsum(length), np.concatenate(held)
            finds = [(*s.find(shard, ends), s.width) for s in sets]
            item, place = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in finds)]) for i in (0, 1))
            width = np.concatenate([np.zeros(0, np.int64), *(np.full(len(f[0]), f[2]) for f in finds)])
            doc = np.searchsorted(ends, place, "right")
            matches: list[list[dict]] = [[] for _ in held]
            first = ends - length
            for d, i, s, e in zip(*(x.tolist() for x in joined(doc, item, place, place + width))):
                matches[d].append({"item_id": ids[i], "start": s - int(first[d]), "end": e - int(first[d])})
            return {name: matches, f"{name}_words": length}

        return compute

    schema = f"{name} array<struct<item_id:string,start:bigint,end:bigint>>, {name}_words bigint"
    return add_columns(documents, schema, start, drop)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, drop: tuple[str, ...] = ()) -> DataFrame:
    """``find_passages`` with counts and the verdict per document.

    ``n_hit`` counts the words inside any match, ``items`` lists the matched
    items' keys (null ones left out), and ``contaminated`` holds when at least
    one word in twenty is hit.
    """
    found = find_passages(documents, benchmark, window, drop=drop)
    by_start = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    covered = F.aggregate(
        by_start,
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("end")),
        lambda a, m: F.struct(
            (a["words"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], a["end"]))).alias("words"),
            F.greatest(a["end"], m["end"]).alias("end"),
        ),
        lambda a: a["words"],
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    return found.withColumns({"n_hit": covered, "items": items}).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    own, restore = set_aside(documents, ("text",))
    return restore(contamination(own, benchmark, window).where(~F.col("contaminated")))
