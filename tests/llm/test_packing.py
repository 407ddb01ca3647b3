"""Packing into sequences: an exact round trip through the tokenizer, and the cheapest cuts. Texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitepulse.llm import packing

from . import plain

TEXTS = [
    "One sentence. Another one! And a third?\nA new line.", "", None, "word " * 900, "x" * 5000, "둘째 문장입니다. 끝", "  two  spaces \t",
    "a <|endoftext|> b", "One sentence. Another one! And a third?\nA new line.", "İstanbul \U0001F600 é", *(f"Row {i}. " * i for i in range(60)),
]


@pytest.mark.parametrize("size, parts", [(64, 1), (256, 3), (2048, 2)])
def test_pieces_hold_every_token_once_and_in_order(spark, size, parts):
    rows = [(i, t, i, "x") for i, t in enumerate(TEXTS)] + [(None, "no key", 0, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length long, ids string").repartition(parts)
    pieces = packing.pack(documents, size=size).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert len(texts) == len(rows)
    for doc, text, *_ in rows:
        held = sorted(texts[doc], key=lambda p: p.start)
        assert [p.start for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        ids = np.frombuffer(b"".join(p.ids for p in held), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1] and {p.doc_tokens for p in held} == {len(ids)}
    lengths = []
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        lengths.append(sum(p.length for p in held))
    assert max(lengths) <= size
    padding = sum(0 if n & (n - 1) == 0 else size - n for n in lengths)
    assert padding < 0.05 * sum(lengths)


def test_cuts_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(200):
        size = draw.choice([8, 16, 32])
        places = [0]
        while len(places) < draw.randint(2, 60):
            places.append(places[-1] + draw.randint(1, size // 2))
        costs = [0] + [draw.choice([1, 4, 9]) for _ in places[1:]]
        cuts = packing.choose_cuts(np.array(places), np.array(costs), size, last=True)
        assert cuts[0] == 0 and cuts[-1] == places[-1]
        lengths = np.diff(cuts)
        assert lengths.max() <= size
        price = sum(0 if n & (n - 1) == 0 else size - n for n in lengths.tolist()) + sum(costs[places.index(c)] for c in cuts[1:])
        assert price == plain.least_cut_cost(places, costs, size)[-1]


def test_empty_table_gives_no_piece(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
