"""Packing of documents into training sequences of a fixed size.

Documents keep their order. A task lays the tokens of its documents end to end
and chooses where to cut them into sequences by dynamic programming: a cut
costs nothing much between documents, more between sentences and most within
one, and every padding token costs 1. A sequence is padded to the full size
unless its length is a power of two.

The cheapest cut before position p lies at most one size back, and its cost is
a term of its own plus one of p, so a monotone queue yields it in constant
time. Sequences of other powers of two are looked up directly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .tokens import byte_encoding, tokenizer_file

#: Sequences that are planned together; the next ones continue where these end.
_TOGETHER = 256
_SENTENCE_ENDS = (b".", b"!", b"?", b"\n", "。".encode(), "！".encode(), "？".encode(), "…".encode())


@dataclass(frozen=True)
class Costs:
    """What a cut costs, in padding tokens."""

    document: int = 1
    sentence: int = 16
    inside: int = 64


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int, last: bool) -> list[int]:
    """The cheapest cuts, from the first place to the last one or, unless ``last``, to one within a size of it.

    ``places`` rise from 0 and are at most ``size`` apart; ``costs`` holds what a cut at each of them costs.
    """
    length = int(places[-1])
    at = np.full(length + 1, -1, np.int32)
    at[places] = np.arange(len(places), dtype=np.int32)
    exact: dict[int, list[int]] = {}
    step = 1
    while step < size:
        ends = np.flatnonzero(places >= step)
        starts = at[places[ends] - step]
        for end, start in zip(ends[starts >= 0].tolist(), starts[starts >= 0].tolist()):
            exact.setdefault(end, []).append(start)
        step *= 2

    where, price = places.tolist(), costs.tolist()
    total, back = [0] * len(where), [0] * len(where)
    queue = deque([0])  # places by rising total + place, the cheapest first
    for j in range(1, len(where)):
        here = where[j]
        while where[queue[0]] < here - size:
            queue.popleft()
        best = queue[0]
        least = total[best] + where[best] + size - here
        for i in exact.get(j, ()):
            if total[i] < least:
                best, least = i, total[i]
        total[j], back[j] = least + price[j], best
        key = total[j] + here
        while queue and total[queue[-1]] + where[queue[-1]] >= key:
            queue.pop()
        queue.append(j)

    end = len(where) - 1
    if not last:
        end = min((i for i in range(end, 0, -1) if where[i] > length - size), key=lambda i: total[i])
    cuts = []
    while end:
        cuts.append(where[end])
        end = back[end]
    return [0, *reversed(cuts)]


def cut_places(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, size: int, costs: Costs, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``ids`` may be cut and their costs: after documents (``ends``), after sentences and, where those are far apart, within them."""
    price = np.zeros(len(ids) + 1, np.int64)
    price[1:][sentence_end[ids]] = costs.sentence
    price[ends] = costs.document
    known = np.concatenate([[0], np.flatnonzero(price)])
    apart = max(size // 16, 1)
    for i in np.flatnonzero(np.diff(known) > apart):
        price[known[i] + apart : known[i + 1] : apart] = costs.inside
    if last:  # the rest may be cut anywhere, so that it fills powers of two
        rest = price[max(len(ids) - size, 1) : -1]
        rest[rest == 0] = costs.inside
    price[0] = 1
    places = np.flatnonzero(price)
    return places, price[places]


class _Packer:
    """Tokens of documents not packed yet, in order, and the sequences made of them."""

    def __init__(self, schema: pa.Schema, sentence_end: np.ndarray, size: int, costs: Costs, first: int):
        self.schema, self.sentence_end, self.size, self.costs = schema, sentence_end, size, costs
        self.sequence = first
        self.keys: pa.Array = pa.array([], schema.field(0).type)
        self.parts: list[np.ndarray] = []
        self.held = 0
        self.lengths = np.zeros(0, np.int64)  # tokens of each held document
        self.begun = 0  # tokens of the first held document that are packed already

    def add(self, keys: pa.Array, parts: list[np.ndarray]) -> None:
        self.keys = pa.concat_arrays([self.keys, keys])
        self.lengths = np.concatenate([self.lengths, [len(p) for p in parts]])
        self.parts += parts
        self.held += sum(map(len, parts))

    def pack(self, last: bool) -> pa.RecordBatch:
        """The pieces of the next sequences; all of them if ``last``."""
        ids = np.concatenate(self.parts)
        ends = np.cumsum(self.lengths) - self.begun
        starts = ends - self.lengths
        places, costs = cut_places(ids, ends, self.sentence_end, self.size, self.costs, last)
        cuts = np.array(choose_cuts(places, costs, self.size, last), np.int64)
        bounds = np.union1d(cuts, ends[ends < cuts[-1]])
        document = np.searchsorted(ends, bounds[:-1], side="right")
        sequence = np.searchsorted(cuts, bounds[:-1], side="right") - 1
        stored = pa.py_buffer(ids.astype("<u4").tobytes())
        texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer((4 * bounds).tobytes()), stored])
        out = pa.RecordBatch.from_arrays([
            self.keys.take(pa.array(document)),
            pa.array(bounds[:-1] - starts[document]), pa.array(np.diff(bounds)), pa.array(self.lengths[document]),
            pa.array(self.sequence + sequence), pa.array(bounds[:-1] - cuts[sequence]),
            texts.cast(self.schema.field("ids").type),
        ], schema=self.schema)
        done = int(np.searchsorted(ends, cuts[-1], side="right"))
        self.sequence += len(cuts) - 1
        self.begun = int(cuts[-1] - starts[done]) if done < len(ends) else 0
        self.keys, self.lengths = self.keys.slice(done), self.lengths[done:]
        self.parts = [ids[cuts[-1] :]]
        self.held = len(self.parts[0])
        return out


def pack(
    documents: DataFrame, size: int = 2048, tokenizer: str | None = None, end: int = 1, costs: Costs = Costs(), key: str = "doc_id"
) -> DataFrame:
    """The pieces of ``documents`` in sequences of at most ``size`` tokens, one row per piece.

    A document is its byte-level BPE tokens (``tokenizer`` is the path of their
    file) and the id ``end``; a null text has no other token. A piece has the
    document's ``key``, its ``start`` and ``length`` in the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` there, and its ``ids`` as
    little-endian unsigned 32-bit numbers. Other columns are not returned. Rows
    with the same key are packed one by one; an empty table gives no piece.

    Each task packs the rows of its partition in their order, holding the tokens
    of some hundred sequences, or of one document where that has more.
    """
    path = tokenizer_file(tokenizer, "byte_bpe_50k.json")
    source = documents.select(key, "text")
    pieces = StructType.fromDDL("start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
    out = StructType([source.schema.fields[0], *pieces.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        encoding = byte_encoding(path)
        sentence_end = np.zeros(max(encoding.max_token_value, end) + 1, bool)
        for token in range(encoding.max_token_value):
            sentence_end[token] = encoding.decode_single_token_bytes(token).endswith(_SENTENCE_ENDS)
        packer = _Packer(to_arrow_schema(out), sentence_end, size, costs, TaskContext.get().partitionId() << 40)

        def tokens(text: str | None) -> np.ndarray:
            return np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end))

        for batch in batches:
            begun, parts, more = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                parts.append(tokens(text.as_py()))
                more += len(parts[-1])
                if packer.held + more >= _TOGETHER * size:
                    packer.add(batch.column(0).slice(begun, len(parts)), parts)
                    yield packer.pack(last=False)
                    begun, parts, more = i + 1, [], 0
            packer.add(batch.column(0).slice(begun, len(parts)), parts)
        if packer.held:
            yield packer.pack(last=True)

    return source.mapInArrow(run, out)
