"""Token alignment against a plain version that encodes every text whole. Texts are made up for the test."""

from __future__ import annotations

import os

import sentencepiece
from tokenizers import Tokenizer

from sitepulse.llm import alignment, tokens

from . import plain

TEXTS = [
    "The same words, the same tokens.", "the  same\n words ", "", None, " leading", "trailing ", "\t", " ", "한국어 문장 12,345", "a▁b", "x" * 400,
    "<|endoftext|> <s> </s>", "İ \U0001F600 é   　x", "The same words, the same tokens.", "nul\0 \x1c y", "word " * 2000,
]


def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    held = {i: b for b, i in tokens.byte_tokens(os.path.join(folder, "byte_bpe_50k.json"))[0].items()}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = alignment.piece_bytes(model)
    return (
        lambda text: [(i, held[i]) for i in tokenizer.encode(text, add_special_tokens=False).ids],
        lambda text: [(i, pieces[i]) for i in model.encode(text)],
    )


def check(documents, key="doc_id"):
    scored, counts = alignment.align_tokenizers(documents, key=key)
    rows = [(r[key], r.text) for r in documents.collect()]
    times, want = plain.alignments(rows, *encoders())
    assert {r[0]: (r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_best, r.count_sum) for r in scored.collect()} == want
    assert {(r.a, r.b): r.links for r in counts.collect()} == times


def test_alignment_matches_whole_texts(spark, monkeypatch):
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS)]
    check(spark.createDataFrame(rows, "doc_id long, text string, row int, planes string").repartition(3))
    check(spark.createDataFrame([], "doc_id long, text string"))


def test_alignment_of_stored_documents(spark, odd):
    check(spark.read.parquet(f"{odd}/documents.parquet").dropDuplicates(["doc_id"]))


def test_bitmaps_keep_their_members():
    import numpy as np

    for step in (1, 3, 40, 5000):
        documents = np.arange(7, 2**15, step)
        assert alignment.members(alignment.bitmap(documents)).tolist() == documents.tolist()
    links = [np.array(held, np.int64).tobytes() for held in ([5, 5, 5, 9], [], [5])]
    found = {pair: ([alignment.members(p).tolist() if p else [] for p in planes], *rest) for pair, planes, *rest in alignment.postings(links)}
    assert found == {5: ([[0, 2], [0]], 2, 4), 9: ([[0]], 1, 1)}
