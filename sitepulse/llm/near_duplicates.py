"""Near-copies among documents, by sketches, banding and exact comparison.

The sketch of a set of shingles is filled in rounds: in each round every
shingle is hashed into one bin, a bin keeps its smallest value of the first
round that reached it, and after as many rounds as there are bins each one
still empty draws from all shingles. So every bin is filled, and one round
over a long text does most of the work. Documents that agree on all bins of a
band form families; within a family, links are confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import SPACED, add_columns, encoded, hashed_words, scrambled, set_aside
from .graph import connected_components

_BLOCK = 256
_COLUMNS = 8192


def shingles(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, or of the whole shorter sequence."""
    width = min(width, len(hashes))
    if not width:
        return np.zeros(0, np.uint64)
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = scrambled(mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(mixed)


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """One value per bin; two sets agree on a bin with the probability of their similarity."""
    out, empty = np.zeros(bins, np.uint64), np.ones(bins, bool)
    at_once = max(1, 8 * bins // len(items))
    for first in range(0, bins, at_once):
        rounds = np.arange(first, min(bins, first + at_once), dtype=np.uint64)
        drawn = scrambled(items[None, :] + scrambled(rounds + np.uint64(1))[:, None])
        place = (drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        keys = np.sort((place << np.uint64(48) | rounds[:, None] << np.uint64(32) | drawn & np.uint64(0xFFFFFFFF)).ravel())
        place = (keys >> np.uint64(48)).astype(np.int64)
        lead = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        lead = lead[empty[place[lead]]]
        out[place[lead]], empty[place[lead]] = keys[lead], False
        if not empty.any():
            return out
    for b in np.flatnonzero(empty):
        out[b] = scrambled(items + scrambled(np.uint64([bins + b + 1]))).min()
    return out


def _linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` are at least ``percent`` similar to which of ``right``."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float64)
    for first in range(0, int(column[-1]) + 1, _COLUMNS):
        low, high = np.searchsorted(column, [first, first + _COLUMNS])
        held = np.zeros((len(sets), _COLUMNS), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        common += held[: len(left)] @ held[len(left) :].T
    size = np.array([len(s) for s in sets])
    return 100 * common >= percent * (size[: len(left), None] + size[None, len(left) :] - common)


def _confirm(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join what is similar in a pair of blocks: at most one per member."""
    group = group.drop_duplicates("node")
    nodes, sets = group["node"].tolist(), [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    one = [i for i, b in enumerate(group["block"]) if b == group["low"].iloc[0]]
    two = [i for i, b in enumerate(group["block"]) if b == group["high"].iloc[0]]
    near = _linked([sets[i] for i in one], [sets[i] for i in two], percent) if one and two else np.zeros((0, 0), bool)
    root = np.arange(len(nodes))
    links = []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, row in zip(one, near):
        for j in np.flatnonzero(row):
            x, y = top(i), top(two[j])
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((nodes[i], nodes[two[j]]))
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicates(documents: DataFrame, percent: int = 80, bands: int = 32, rows: int = 5) -> DataFrame:
    """One row per document: which group of near-copies it belongs to.

    Words are runs of non-space characters without ASCII case. Two documents
    are linked when their sets of distinct 5-word shingles (a shorter text is
    one shingle) share at least ``percent`` of the union. Returns doc_id,
    ``text_hash``, ``n_shingles``, ``component`` (an opaque key; null for a
    text without words, which is linked with nothing) and ``component_id``,
    the smallest doc_id of the group.

    Equal sets become one node first, so a mass of copies costs one row each.
    A family of thousands of different near-copies is compared in pairs of
    blocks spread over tasks, each of which returns at most one link per
    member. Rows that share a doc_id are judged by their own texts.
    """

    def start():
        def compute(batch):
            size, node, found = [], [], []
            for words in hashed_words(encoded(batch), SPACED):
                items = shingles(words)
                size.append(len(items))
                node.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
                if len(items):
                    values = sketch(items, bands * rows).reshape(bands, rows)
                    mixed = np.arange(bands, dtype=np.uint64)
                    for i in range(rows):
                        mixed = scrambled(mixed * np.uint64(0x9E3779B97F4A7C15) + values[:, i])
                    found.append(mixed.view(np.int64))
                else:
                    found.append(None)
            return {"n_shingles": size, "node": node, "bands": found}

        return compute

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    marked = add_columns(texts, "n_shingles bigint, node binary, bands array<bigint>", start, drop=("text",)).checkpoint()
    classes = marked.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("least_id"), F.first("bands").alias("bands")
    )
    members = classes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    families = connected_components(members.join(buckets, "bucket").select(F.col("node").alias("a"), "b"))
    links = _confirmed_links(texts, classes, families, percent)
    components = connected_components(links)
    named = classes.select("node", "least_id").join(components, "node", "left").select(
        "node", "least_id", F.coalesce("component", "node").alias("component")
    )
    ids = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = marked.drop("bands").join(named.join(ids, "component").drop("least_id"), "node", "left")
    return result.select(
        "doc_id", "text_hash", "n_shingles", "component",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _confirmed_links(texts: DataFrame, classes: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of the same family whose full sets are similar enough."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    chosen = (
        families.join(sizes, "component").join(classes.select("node", "first"), "node")
        .select("node", "component", "blocks", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    )
    held = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))

    def start():
        return lambda batch: {"shingles": [shingles(words).tobytes() for words in hashed_words(encoded(batch), SPACED)]}

    sets = add_columns(held.select("node", "component", "blocks", "text"), "shingles binary", start, drop=("text",))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "component", "shingles", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    return pairs.groupBy("component", "low", "high").applyInPandas(
        lambda group: _confirm(group, percent), "a binary, b binary"
    )


def one_of_each(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest doc_id stays.

    Of repeated rows one stays, and texts without words all stay.
    """
    found = near_duplicates(documents, percent).where(F.col("component").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")))
    single = F.col("component").isNotNull()
    # A key that is never null lets the last step reuse the partitioning of the join, so texts are shuffled once.
    row = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit("")).alias("_row")
    kept = found.groupBy("component", "doc_id", F.when(~single, F.col("text_hash")).alias("_wordless")).agg(
        F.min("text_hash").alias("_text_hash")
    ).select(row, "_text_hash", single.alias("_single"))
    own, restore = set_aside(documents, ("doc_id", "text"))
    joined = own.select("*", row, F.xxhash64("text").alias("_text_hash")).join(kept, ["_row", "_text_hash"])
    copy = F.when(~F.col("_single"), F.monotonically_increasing_id())
    return restore(joined.withColumn("_copy", copy).dropDuplicates(["_row", "_text_hash", "_copy"]))
