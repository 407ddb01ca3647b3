"""Which tokens of two tokenizers go together, across a corpus.

Every text is encoded by byte-level BPE and by a piece model. Where tokens of
both end at the same byte, they are linked; the places where that happens cut
both encodings into groups that cover the same bytes.

How often two ids are linked in the whole corpus comes from an inverted index.
Documents are dealt into blocks. For each pair of ids a block keeps bitmaps of
its documents, one for each binary digit of the number of links: their union
holds the documents that link the pair, and their sizes, each weighed by its
digit, add up to the links. The counts of the blocks are added, joined back to
the bitmaps, and added up per document from there.

No token crosses a single space between two words. So texts are cut there, and
a task aligns each different word once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import run_folder
from .tokens import byte_encoding, tokenizer_file

_WORD_END = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "▁"
#: Most documents and links of a block, and words that a task keeps aligned.
_DOCUMENTS, _LINKS, _WORDS = 2**15, 4_000_000, 300_000
_PIECE_BITS = 24
#: A bitmap lists its documents as 16-bit numbers or holds a bit for each one of the block.
_LISTED, _BITS = b"\0", b"\1"

#: Tokens of both encodings, links as pairs of ids, and the groups as text.
Aligned = tuple[int, int, bytes, str]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]


class WordAligner(dict[str, Aligned | None]):
    """Alignments by word; None for a word that the piece model does not give back byte by byte."""

    def __init__(self, byte_file: str, piece_file: str):
        self.encoding = byte_encoding(byte_file)
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.pieces = piece_bytes(self.model)
        tokens = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.max_token_value)]
        self.sizes = np.array(list(map(len, tokens))), np.array(list(map(len, self.pieces)))
        # Each id as text, followed by what stands between it and the next one.
        self.marked = [[f"{i}{mark}" for i in range(max(map(len, self.sizes)))] for mark in (",", "|", ";", "")]

    def learn(self, words: list[str]) -> None:
        """Align new words, all at once."""
        encoded = self.model.encode(words, num_threads=1)
        good = [b"".join([self.pieces[i] for i in ids]) == b" " + w.encode() for w, ids in zip(words, encoded)]
        self.update((w, None) for w, fine in zip(words, good) if not fine)
        words = [w for w, fine in zip(words, good) if fine]
        if not words:
            return
        counts = [len(ids) for ids, fine in zip(encoded, good) if fine]
        b = np.fromiter(chain.from_iterable(ids for ids, fine in zip(encoded, good) if fine), np.int64, sum(counts))
        a = self.encoding.encode_to_numpy(f" {' '.join(words)}", disallowed_special=()).astype(np.int64)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, both), np.searchsorted(ends_b, both)
        pairs = (a[last_a] << _PIECE_BITS | b[last_b]).tobytes()

        # Tokens in the order of the text form: those of a group by the first encoding, then by the second.
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        order_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
        order_b = np.arange(len(b)) + (last_a + 1)[group_b]
        mark = np.zeros(len(a) + len(b), np.int64)
        ids = mark.copy()
        ids[order_a], ids[order_b] = a, b
        mark[order_a[last_a]], mark[order_b[last_b]] = 1, 2
        word_ends = np.cumsum(counts)
        groups = np.searchsorted(last_b, word_ends)  # groups up to the end of each word
        ends = order_b[word_ends - 1] + 1
        mark[ends - 1] = 3
        text = [self.marked[m][i] for m, i in zip(mark.tolist(), ids.tolist())]
        done, group, tokens = 0, 0, 0
        for word, end, to, count, upto in zip(words, ends.tolist(), groups.tolist(), counts, (last_a[groups - 1] + 1).tolist()):
            self[word] = (upto - tokens, count, pairs[8 * group : 8 * to], "".join(text[done:end]))
            done, group, tokens = end, to, upto

    def align(self, texts: list[str]) -> Iterator[Aligned | None]:
        """The alignment of each text; None where one has no tokens."""
        cut = [_WORD_END.split(t) if t else [] for t in texts]
        if len(self) > _WORDS:
            self.clear()
        new = {w for words in cut for w in words if w not in self}
        if new:
            self.learn(list(new))
        for words in cut:
            found = [self[w] for w in words]
            if not found or None in found:
                yield None
            else:
                a, b, pairs, groups = zip(*found)
                yield sum(a), sum(b), b"".join(pairs), ";".join(groups)


def bitmap(documents: np.ndarray) -> bytes:
    """A set of numbers below 2**15, in the smaller of two forms."""
    if 2 * len(documents) <= documents[-1] // 8 + 1:
        return _LISTED + documents.astype("<u2").tobytes()
    bits = np.zeros(int(documents[-1]) + 1, bool)
    bits[documents] = True
    return _BITS + np.packbits(bits, bitorder="little").tobytes()


def members(stored: bytes) -> np.ndarray:
    """The numbers in a bitmap."""
    if stored[:1] == _LISTED:
        return np.frombuffer(stored, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(stored, np.uint8, offset=1), bitorder="little"))


def postings(links: list[bytes]) -> Iterator[tuple[int, list[bytes], int, int]]:
    """Each pair linked by the documents of a block: its bitmaps by binary digit, its documents and its links."""
    pairs = np.frombuffer(b"".join(links), np.int64).astype(np.uint64)
    documents = np.repeat(np.arange(len(links), dtype=np.uint64), [len(part) // 8 for part in links])
    both, times = np.unique(pairs << np.uint64(15) | documents, return_counts=True)
    pairs, documents = (both >> np.uint64(15)).astype(np.int64), (both & np.uint64(2**15 - 1)).astype(np.int64)
    edges = [*np.flatnonzero(np.diff(pairs, prepend=-1)).tolist(), len(pairs)]
    for first, last in zip(edges, edges[1:]):
        of, counts = documents[first:last], times[first:last]
        planes = [of[(counts >> digit & 1) > 0] for digit in range(int(counts.max()).bit_length())]
        stored = [bitmap(plane) if len(plane) else b"" for plane in planes]
        yield int(pairs[first]), stored, last - first, sum(len(plane) << digit for digit, plane in enumerate(planes))


_ROW = (
    "block bigint, row int, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
    "pair bigint, planes array<binary>, documents bigint, links bigint"
)


def index_links(documents: DataFrame, byte_file: str, piece_file: str, key: str) -> DataFrame:
    """Per document its own figures (``row``), and per block and linked pair its postings (``pair``)."""
    source = documents.select(key, "text")
    out = StructType([source.schema.fields[0], *StructType.fromDDL(_ROW).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(out)
        aligner = WordAligner(byte_file, piece_file)
        block, links, size = TaskContext.get().partitionId() << 32, [], 0

        def filled(count: int, columns: dict) -> pa.RecordBatch:
            arrays = [columns.get(f.name, pa.nulls(count, f.type)) for f in schema]
            return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, schema)], schema=schema)

        def indexed() -> Iterator[pa.RecordBatch]:
            rows = list(postings(links))
            for i in range(0, len(rows), 10_000):
                pairs, planes, held, total = zip(*rows[i : i + 10_000])
                yield filled(len(pairs), {"block": [block] * len(pairs), "pair": pairs, "planes": planes, "documents": held, "links": total})

        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                found = [a or (0, 0, b"", None) for a in aligner.align(part.column(1).to_pylist())]
                if len(links) + len(found) > _DOCUMENTS or size > _LINKS:
                    yield from indexed()
                    block, links, size = block + 1, [], 0
                a, b, pairs, groups = zip(*found)
                yield filled(len(found), {
                    schema.names[0]: part.column(0), "block": [block] * len(found), "row": range(len(links), len(links) + len(found)),
                    "n_a": a, "n_b": b, "n_groups": [len(p) // 8 for p in pairs],
                    "groups_sha256": ["" if g is None else hashlib.sha256(g.encode()).hexdigest() for g in groups],
                })
                links += pairs
                size += sum(map(len, pairs)) // 8
        yield from indexed()

    return source.mapInArrow(run, out)


def pair_counts(index: DataFrame) -> DataFrame:
    """Documents and links of every pair of ids, and whether it is its second id's most linked one (``best``; ties are)."""
    counts = index.where("pair is not null").groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND(2**_PIECE_BITS - 1))
    highest = counts.groupBy("b").agg(F.max("links").alias("_highest"))
    return counts.join(highest, "b").select(
        "pair", F.shiftright("pair", _PIECE_BITS).alias("a"), "b", "documents", "links", (F.col("links") == F.col("_highest")).alias("best")
    )


def _scores(rows: pa.Table, postings: pa.Table) -> pa.Table:
    """The rows of a block with what its postings add up to per row."""
    best = np.zeros(rows.num_rows, np.int64)
    total = np.zeros(rows.num_rows, np.int64)
    listed: list[bytes] = []
    weights: list[tuple[int, int, int]] = []
    for planes, count, first in zip(*(postings.column(c).to_pylist() for c in ("planes", "count", "best"))):
        for digit, stored in enumerate(planes):
            if stored[:1] == _LISTED:
                listed.append(stored[1:])
                weights.append((len(stored) // 2, count << digit, first << digit))
            elif stored:
                of = members(stored)
                total[of] += count << digit
                best[of] += first << digit
    if listed:
        of = np.frombuffer(b"".join(listed), "<u2")
        sizes, counts, firsts = np.array(weights, np.int64).T
        np.add.at(total, of, np.repeat(counts, sizes))
        np.add.at(best, of, np.repeat(firsts, sizes))
    at = rows.column("row").to_numpy()
    return rows.drop_columns(["block", "row"]).append_column("n_best", pa.array(best[at])).append_column("count_sum", pa.array(total[at]))


def align_tokenizers(
    documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Alignment figures of every document, and the counts of every linked pair of ids.

    Per document: ``key``, the tokens ``n_a`` of byte-level BPE over a space and
    the text, the tokens ``n_b`` of the piece model over the text, ``n_groups``
    (each ends in one link), a digest of the groups, ``n_best`` (links whose
    count is the highest of their piece) and ``count_sum`` (over its links, how
    often each pair is linked in the corpus). A text that is null, empty or not
    given back byte by byte has no tokens. Other columns are not returned, rows
    with the same key are treated one by one, and an empty table gives two
    empty ones. Special tokens written in a text are plain text.
    """
    spark = documents.sparkSession
    files = tokenizer_file(byte_file, "byte_bpe_50k.json"), tokenizer_file(piece_file, "piece_bpe_32k.model")
    folder = run_folder(spark, "alignment", "links")
    index_links(documents, *files, key).write.parquet(folder)
    index = spark.read.parquet(folder)
    counts = pair_counts(index)
    counted = index.where("pair is not null").select("block", "pair", "planes").join(
        counts.select("pair", F.col("links").alias("count"), F.col("best").cast("bigint").alias("best")), "pair"
    )
    # Read anew: both sides of a cogroup must be tables of their own.
    own = spark.read.parquet(folder).where("row is not null").select("block", "row", key, "n_a", "n_b", "n_groups", "groups_sha256")
    fields = [own.schema[name] for name in own.columns[2:]] + StructType.fromDDL("n_best bigint, count_sum bigint").fields
    scored = own.groupBy("block").cogroup(counted.drop("pair").groupBy("block")).applyInArrow(_scores, StructType(fields))
    return scored, counts
