"""Exact top-k search by inner product, with branch and bound over dimensions.

Vectors of a batch are held by column. For one query the columns where it is
largest come first: partial products add up block by block, and what the
remaining columns can still add is at most the product of the remaining
norms. Vectors that cannot reach the k-th score any more are left out, so later
blocks touch few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out,
    as are rows without a vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return good.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Vectors as columns, cut or filled with zeros to ``width`` components."""
    out = np.zeros((width, batch.num_rows))
    for i, vector in enumerate(batch.column("vector")):
        held = vector.values.to_numpy(zero_copy_only=False)[:width]
        out[: len(held), i] = held
    return out


def _best(query: np.ndarray, columns: np.ndarray, norms: np.ndarray, open_: np.ndarray, floor: float, k: int, step: int = 8):
    """Places and scores of the vectors that may be among the k best and reach ``floor``."""
    order = np.argsort(-np.abs(query), kind="stable")
    score, rest = np.zeros(len(open_)), norms[open_].copy()
    left = float((query**2).sum())
    for first in range(0, len(order), step):
        part = order[first : first + step]
        held = columns[part[:, None], open_[None, :]]
        score += query[part] @ held
        rest -= (held**2).sum(0)
        left -= float((query[part] ** 2).sum())
        bound = np.sqrt(np.maximum(rest, 0) * max(left, 0)) * (1 + 1e-9)
        if len(open_) > k:
            floor = max(floor, np.partition(score - bound, len(open_) - k)[len(open_) - k])
        keep = score + bound >= floor
        if not keep.all():
            open_, score, rest = open_[keep], score[keep], rest[keep]
    return open_, score


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block_values: int = 4_000_000) -> DataFrame:
    """For each query its ``k`` highest inner products: query_id, rank, vec_id, score.

    Both tables have vec_id and ``vector`` (whole numbers; scores are exact
    below 2^53). Vectors of unequal length compare as if filled with zeros. A
    query is not compared with rows of its own vec_id; ties go to the smaller
    vec_id. Queries go out in blocks of at most ``block_values`` components,
    each of which is one pass over the vectors.
    """
    queries = queries.distinct()
    size = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    blocks = int(size.n * (size.width or 0) // block_values) + 1
    found = None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == b).toArrow()
        part = _search(vectors, block["vec_id"].to_numpy().astype(np.int64), _matrix(block, size.width or 0), b, k)
        found = part if found is None else found.union(part)
    by_score = Window.partitionBy("_block", "_query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score")
    )


def _search(vectors: DataFrame, ids: np.ndarray, wanted: np.ndarray, block: int, k: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((ids, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(query_ids)
        for batch in batches:
            columns, held = _matrix(batch, len(queries)), batch.column("vec_id").to_numpy()
            norms, every = (columns**2).sum(0), np.arange(batch.num_rows)
            for q, query_id in enumerate(query_ids):
                scores, near = best[q]
                others = every[held != query_id]
                place, score = _best(queries[:, q], columns, norms, others, scores[-1] if len(scores) == k else -np.inf, k)
                scores, near = np.append(scores, score), np.append(near, held[place])
                order = np.lexsort((near, -scores))[:k]
                best[q] = scores[order], near[order]
        counts = [len(s) for s, _ in best]
        if sum(counts):
            yield pa.RecordBatch.from_pydict({
                "_block": np.full(sum(counts), block, np.int32), "_query": np.repeat(np.arange(len(counts), dtype=np.int32), counts),
                "query_id": np.repeat(query_ids, counts), "vec_id": np.concatenate([n for _, n in best]),
                "score": np.concatenate([s for s, _ in best]),
            })

    return vectors.select("vec_id", "vector").mapInArrow(run, "_block int, _query int, query_id bigint, vec_id bigint, score double")
