"""Columns computed in Python over Arrow batches, and word helpers for them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Tables that lower-case A-Z and turn what separates words into a space: all but 0-9, A-Z, a-z and non-ASCII, or white space alone.
ALPHANUMERIC = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SPACED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))

_TOGETHER = 500_000


def add_columns(
    df: DataFrame, schema: str, start: Callable[[], Callable[[pa.RecordBatch], dict]], drop: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with the columns of ``schema`` added, computed batch by batch.

    ``start`` runs once per task and returns the function that turns a batch
    into a dict of column name to values, one value per row. Columns named in
    ``drop`` are read but not returned, so long texts do not travel back.
    """
    added = StructType.fromDDL(schema)
    names = {name.lower() for name in added.names}
    source = df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    kept = [i for i, c in enumerate(source.columns) if c not in drop]
    out = StructType([source.schema.fields[i] for i in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added)
        compute = start()
        for batch in batches:
            if batch.num_rows:
                values = compute(batch)
                made = (values[f.name] for f in types)
                arrays = [batch.column(i) for i in kept] + [
                    v if isinstance(v, pa.Array) else pa.array(v, type=f.type) for f, v in zip(types, made)
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return source.mapInArrow(run, out)


def encoded(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The texts of a batch as UTF-8 bytes, one at a time; null is empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def scrambled(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(texts: Iterable[bytes], table: bytes) -> Iterator[np.ndarray]:
    """64-bit hashes of the words of each text, cut as ``table`` says; many short texts are hashed at once."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text.translate(table))
        size += len(text)
        if size > _TOGETHER:
            yield from _hashed(held)
            held, size = [], 0
    if held:
        yield from _hashed(held)


def _hashed(texts: list[bytes]) -> list[np.ndarray]:
    joined = b" ".join([b"", *texts, b" " * 8])
    letters = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(letters != 32)) + 1
    starts, length = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(joined) - 7, np.uint64, joined, strides=(1,))
    # Each round takes in eight more letters of the words that have them.
    hashes = scrambled(length.astype(np.uint64) + np.uint64(1))
    at, left = np.arange(len(starts)), length
    for first in range(0, 64, 8):
        unused = np.uint64(8) * np.maximum(8 - left, 0).astype(np.uint64)
        part = eights[starts[at] + first] << unused
        hashes[at] = scrambled(hashes[at] * np.uint64(0x9E3779B97F4A7C15) + part)
        more = left > 8
        at, left = at[more], left[more] - 8
        if not len(at):
            break
    for i in at:
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : starts[i] + length[i]])
    bounds = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return np.split(hashes, bounds[:-1])


def remainder(column: str, divisor: int) -> Column:
    """crc32 of a key written as text, modulo ``divisor``; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Documents with their label, for at most ``rows`` labelled keys.

    Keys are picked in the order of a hash, so reruns pick the same ones. A
    key labelled more than once takes its highest label; labels other than 0
    and 1 are left out. The picked keys are at most ``rows``, hence broadcast.
    """
    picked = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def set_aside(df: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with the columns not in ``used`` under names that no operator uses, and the way back."""
    names = {c: c if c in used else f"_own_{i}" for i, c in enumerate(df.columns)}
    renamed = df.select([F.col(f"`{c}`").alias(n) for c, n in names.items()])
    return renamed, lambda out: out.select([F.col(n).alias(c) for c, n in names.items()])
