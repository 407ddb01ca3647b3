"""Corpus operators against plain versions, over small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitepulse.llm import decontamination, language_model, mixing, near_duplicates, nearest, personal_data, quality
from sitepulse.llm import secrets, sharding, toxicity

from . import plain

DRAW = random.Random(5)
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "ei", "o", "ung", "é")]
SCHEMA = "doc_id long, text string, source string, SCORE string, matches int"


def prose(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


def edited(text, every):
    words = text.split()
    return " ".join("neu" if i % every == every - 1 else w for i, w in enumerate(words))


BASE, LONG = prose(300), prose(30_000)
ROWS = [
    (0, BASE, "b"), (1, BASE, "b"), (2, edited(BASE, 150), None), (3, edited(BASE, 90), "a"), (4, edited(BASE, 20), "a"),
    (5, "", "a"), (6, None, "a"), (7, " \n\t", "c"), (8, "Drei kurze Wörter", "c"), (9, "drei kurze wörter", "c"),
    (10, LONG, "a"), (11, "x" * 3000 + " " + prose(40), "b"), (11, prose(60), None), (None, prose(50), "b"), (12, None, None),
    *((i, prose(80 + i), "abc"[i % 3]) for i in range(20, 60)),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*r, "own", 3) for r in ROWS], SCHEMA).repartition(3).checkpoint()


def test_near_duplicates_match_all_pairs(documents):
    unique = documents.where("doc_id is not null and doc_id != 11")
    for percent in (80, 95):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(unique, percent).collect()}
        assert got == plain.near_duplicates([(d, t) for d, t, _ in ROWS if d not in (None, 11)], percent)


def test_one_of_each_keeps_columns_and_wordless_texts(documents):
    spaces = documents.where("doc_id = 5").withColumn("text", F.lit("  "))
    kept = near_duplicates.one_of_each(documents.union(documents.where("doc_id = 20")).union(spaces))
    assert kept.columns == documents.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] == ids[6] == ids[7] == ids[20] == ids[None] == 1 and not ids[1] and not ids[2] and ids[5] == ids[11] == 2


def test_large_family_is_split_and_confirmed():
    sets = [np.unique(np.random.default_rng(i).integers(0, 60, 40).astype(np.uint64)) for i in range(30)]
    near = near_duplicates._linked(sets[:10], sets[10:], 60)
    want = [[100 * len(set(a) & set(b)) >= 60 * len(set(a) | set(b)) for b in map(list, sets[10:])] for a in map(list, sets[:10])]
    assert near.tolist() == want


def test_sketch_estimates_similarity():
    a, b = (near_duplicates.shingles(np.arange(s, s + 1000, dtype=np.uint64)) for s in (0, 200))
    same = (near_duplicates.sketch(a, 2048) == near_duplicates.sketch(b, 2048)).mean()
    assert abs(same - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.05
    assert len(set(near_duplicates.sketch(a[:1], 160).tolist())) == 160


def test_contamination_matches_plain_search(spark, documents):
    items = [(1, " ".join(BASE.split()[40:70])), (2, "drei, kurze WÖRTER!".replace("Ö", "ö")), (3, None), (4, "..."), (10, prose(20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = documents.where("doc_id is not null and doc_id != 11")
    for block_bytes in (16_000_000, 100):
        found = decontamination.find_passages(rows, benchmark, block_bytes=block_bytes)
        assert {r.doc_id: len({m.item_id for m in r.matches}) for r in found.collect()} == {
            d: w[2] for d, w in plain.contamination([(d, t) for d, t, _ in ROWS], items).items() if d not in (None, 11)
        }
    want = plain.contamination([(d, t) for d, t, _ in ROWS], items)
    got = decontamination.contamination(rows, benchmark).collect()
    assert all((r.n_words, r.n_hit, r.contaminated) == (want[r.doc_id][0], want[r.doc_id][1], want[r.doc_id][4]) for r in got)
    assert decontamination.decontaminate(documents, benchmark).columns == documents.columns


def test_language_model_is_a_distribution_and_counts_agree(documents):
    rows = documents.where("doc_id is not null and doc_id != 11")
    model = language_model.fit_language_model(rows, states=3, own=20, frequent=30, rounds=1)
    total, want = plain.base_scores([(d, t) for d, t, _ in ROWS if d not in (None, 11)], {d for d, *_ in ROWS} - {None, 11})
    assert model.vocabulary.total == total
    got = {r.doc_id: (r.n_tokens, r.n_known, r.base_score) for r in language_model.score_texts(rows, model).collect()}
    assert {d: g[:2] for d, g in got.items()} == {d: w[:2] for d, w in want.items()}
    assert all(g[2] == pytest.approx(want[d][2]) for d, g in got.items())
    chain = model.chain
    assert np.allclose([chain.start.sum(), *chain.move.sum(1), *chain.emit.sum(0)], 1)


def test_forward_equals_sum_over_all_paths():
    draw = np.random.default_rng(3)
    chain = language_model.Markov(*(m / m.sum(a, keepdims=True) for m, a in ((draw.random(2), 0), (draw.random((2, 2)), 1), (draw.random((4, 2)), 0))))
    ids, total = [0, 3, 1, 2], 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = chain.start[path[0]] * chain.emit[ids[0], path[0]]
        for i in range(1, 4):
            chance *= chain.move[path[i - 1], path[i]] * chain.emit[ids[i], path[i]]
        total += chance
    assert chain.forward(language_model.Sequences.of([np.array(ids)])).prod() == pytest.approx(total)


def test_shards_are_gapless_and_grow_into_the_new_one(documents):
    placed = sharding.place_in_shards(documents, [1.0, 2.0, 1.0], ties=["text"]).withColumn("more", sharding.shard_of(F.col("doc_id"), [1.0, 2.0, 1.0, 1.0]))
    rows = placed.collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == len(ROWS) and all(r.more in (r.shard, 3) for r in rows)


def test_mix_comes_near_its_targets(documents):
    sized = documents.select("doc_id", "source", mixing.count_words().alias("size"), F.xxhash64("text").alias("h"))
    rows = mixing.plan_mix(sized, [(5.0, 5.0), (1.0, 3.0), (1.0, 1.0)], ties=["h"]).collect()
    assert len(rows) == len(ROWS) and all(r.taken <= 2 * r["size"] and len(r.positions) <= 2 for r in rows)
    assert all(0 <= p <= 1 for r in rows for p in r.positions)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert mixing.mix(documents, [(1.0, 1.0)]).columns == documents.columns


def test_shards_keep_the_training_order(spark, documents, tmp_path):
    mixing.mix(documents, [(6.0, 1.0), (1.0, 3.0)]).repartition(3).write.parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    order = stored.select("doc_id", "text", "_metadata.file_name", "_metadata.row_index").collect()
    order.sort(key=lambda r: (r.file_name, r.row_index))
    placed = corpus_pipeline.place(spark, stored, "").collect()
    shards = {r.doc_id: r.shard for r in placed}
    assert len(placed) == len(order) and len(set(shards.values())) > 1
    for shard in set(shards.values()):
        rows = sorted((r for r in placed if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in rows] == list(range(len(rows)))
        assert [(r.doc_id, r.text) for r in rows] == [(r.doc_id, r.text) for r in order if shards[r.doc_id] == shard]


def test_personal_data_equals_patterns():
    marks = personal_data.anchors()
    # Made-up addresses and numbers.
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234567",
             "+1", "İ😀", "a@b.c@d.e", "0.0.0.00255", ".", " ", "-", "12345678901234567890", "+123456789012345678", "x" * 20]
    for _ in range(3000):
        text = "".join(DRAW.choice(parts) for _ in range(DRAW.randint(0, 8)))
        found = [(personal_data.KINDS[k], s, e) for s, k, e in personal_data.find_personal_data(text, marks) if k < 4]
        assert found == plain.personal_data(text), text


def test_accounts_are_found_beside_letters_that_grow_in_lower_case():
    text = "İstanbul, IBAN DE89370400440532013000, Passport No C01X00T47"  # made-up numbers
    found = [text[s:e] for s, k, e in personal_data.find_personal_data(text, personal_data.anchors()) if personal_data.KINDS[k] == "account"]
    assert found == ["DE89370400440532013000", "C01X00T47"]


def test_nearest_equals_full_search(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(0, 0.3, 12)]) for i in range(200)] + [(200, None), (201, [None] * 12), (202, [float("nan")] * 12)]
    rows += [(203, rows[7][1]), (204, rows[7][1])]
    vectors = nearest.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).checkpoint()
    held = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    want = {(q, rank + 1, v, -s) for q in held if q % 50 == 0
            for rank, (s, v) in enumerate(sorted((-int(held[q] @ x), v) for v, x in held.items() if v != q)[:5])}
    for block in (4_000_000, 20):
        assert {tuple(r) for r in nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5, block).collect()} == want


def test_classifiers_learn_what_is_held_out(spark):
    good, bad = [prose(60) for _ in range(80)], [prose(30).upper() + " !!! ### $$$" for _ in range(80)]
    rude = [f"{prose(30)} {w} {prose(30)}" for w in ("dolt", "oaf") for _ in range(40)]  # made-up insults
    rows = [(i, t) for i, t in enumerate(good + bad + rude)] + [(999, ""), (1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").checkpoint()
    labels = spark.createDataFrame([(i, int(not 80 <= i < 160), int(i >= 160)) for i in range(240) if i % 3] + [(5, None, None)],
                                   "doc_id long, quality int, toxic int")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scores) == 242 and all(r.predicted == int(not 80 <= r.doc_id < 160) for r in scores if r.doc_id < 240)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all(r.predicted == int(r.doc_id >= 160) for r in scores if r.doc_id < 240) and all(0 <= r.score <= 1 for r in scores)


def test_rare_insults_count_beside_common_clean_words(spark):
    insults = [f"dolt{a}{b}" for a in "abc" for b in "defgh"]  # made up, each in three examples only
    rude = [f"{prose(12)} {w} {prose(12)}" for w in insults for _ in range(4)]
    clean = [f"{prose(12)} server{i % 9} {prose(12)}" for i in range(400)]
    docs = spark.createDataFrame([*enumerate(rude + clean)], "doc_id long, text string").checkpoint()
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(460) if i % 4], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scores) == 460 and all(r.predicted == int(r.doc_id < 60) for r in scores)


def test_secret_scan_tells_tokens_from_digests(spark):
    def digits(n):
        return "".join(DRAW.choice("0123456789abcdef") for _ in range(n))

    # Made-up credentials.
    texts = [f'{prose(5)}\n{prose(3)} token = "{digits(40)}" {prose(3)}' if i % 2 else f"{prose(4)} commit {digits(40)} {prose(2)}" for i in range(120)]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate([*texts, "", None])], "doc_id long, text string, source string")
    found = secrets.find_candidates(docs)
    model = secrets.fit_secret_filter(found.where("doc_id < 80").withColumn("label", (F.col("doc_id") % 2).cast("int")))
    rows = secrets.scan_secrets(docs, model).collect()
    assert len(rows) == 120 and all(r.is_secret == bool(r.doc_id % 2) for r in rows)
    assert all(texts[r.doc_id].split("\n")[r.line - 1][r.start : r.end] == r.value for r in rows)


def test_secrets_of_any_form_are_candidates(spark):
    # Made-up credentials.
    forms = [
        ("API_KEY=9f86d081884c7d659a2feaa0c55ad015", "9f86d081884c7d659a2feaa0c55ad015"), ('password = "Tr0ub4dor&3"', "Tr0ub4dor&3"),
        ("AWS_SECRET_ACCESS_KEY_2=wJalrXUtnFEMI/K7MDENG+bPxRfiCY", "wJalrXUtnFEMI/K7MDENG+bPxRfiCY"), ("db_password: 'no digits, here'", "no digits, here"),
        ('{"client_secret": "aB3+dE6/gH9=="}', "aB3+dE6/gH9=="), ("blob dGhpcyBpcyBhIHRlc3Qx== end", "dGhpcyBpcyBhIHRlc3Qx=="), ("pwd=hunter", "hunter"),
    ]
    docs = spark.createDataFrame([(i, f"first\n{t}", "src") for i, (t, _) in enumerate(forms)], "doc_id long, text string, source string")
    rows = secrets.find_candidates(docs).collect()
    assert sorted((r.doc_id, r.value) for r in rows) == [(i, v) for i, (_, v) in enumerate(forms)]
    assert all(forms[r.doc_id][0][r.start : r.end] == r.value and forms[r.doc_id][0].startswith(r.before) for r in rows)


def test_empty_tables(spark, documents):
    none, labels = documents.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert not near_duplicates.near_duplicates(none).collect() and not decontamination.contamination(none, items).collect()
    assert not quality.score_quality(none, quality.fit_quality(none, labels)).collect()
    assert not toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).collect()
    assert not language_model.score_texts(none, language_model.fit_language_model(none)).collect()
    assert not mixing.mix(none, [(1.0, 1.0)]).collect() and not personal_data.mark_personal_data(none).collect()
