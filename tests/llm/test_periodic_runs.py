"""Periodic runs against a search period by period. Texts are made up for the test."""

from __future__ import annotations

import random

from sitepulse.llm import jobs, periodic_runs

from . import plain


def repeating_texts():
    draw = random.Random(8)
    for _ in range(600):
        words = [draw.choice("abcde"[: draw.randint(1, 5)]) for _ in range(draw.randint(0, 50))]
        if words and draw.random() < 0.7:
            period, first = draw.randint(1, 9), draw.randrange(len(words))
            words += [draw.choice("ab") for _ in range(draw.randint(0, 40))]
            for i in range(first + period, len(words) - draw.randint(0, 5)):
                words[i] = words[i - period]
        yield words


def test_runs_match_a_plain_search(spark):
    texts = [*repeating_texts(), ["Same"] * 5, ["same"] * 6, ["same"] * 3 + ["Same"] * 3, ["z"] * 20_000, [f"w{i % 500}" for i in range(6000)]]
    rows = [(i, draw_spaces(words, i), "own") for i, words in enumerate(texts)] + [(-1, None, "own"), (-2, " \n ", "own"), (None, "a " * 9, "own")]
    found = periodic_runs.mark_runs(spark.createDataFrame(rows, "doc_id long, text string, Runs string").repartition(3))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in found.collect()}
    assert got[-1] == got[-2] == ([], "") and got[None] == ([(0, 9, 1)], "a")
    for i, words in enumerate(texts):
        runs = plain.periodic_runs(words) if len(words) < 6000 else [(0, len(words), len(set(words)))]
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i] == (runs, " ".join(w for k, w in enumerate(words) if k not in repeated)), words


def draw_spaces(words, seed):
    draw = random.Random(seed)
    return "".join(w + draw.choice([" ", "  ", "\n", "\t "]) for w in words)


def test_longest_run_is_chosen_by_exact_fraction(spark):
    # Both runs last 4.5 periods; the first one counts.
    text = " ".join([*"abababababab"[:9], "-", *("c", "d", "e", "f") * 4, "c", "d"])
    row = jobs.repeated_stretches(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (2, 0, 9, 2, 4500) and row[1][1:6] == (0, None, None, None, None)


def test_empty_table(spark):
    assert periodic_runs.mark_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
