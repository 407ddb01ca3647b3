"""Toxicity votes and their calibration. Texts and insults are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np

from sitepulse.llm import toxicity
from sitepulse.llm.batches import ALPHANUMERIC, hashed_words

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "ei", "o", "ung")]
INSULTS = ["grobmuk", "flunzer", "drekpol", "mistvog", "schrumm", "zwackel"]


def texts(n, seed):
    """Prose, a fifth of which holds one insult or two."""
    draw = random.Random(seed)
    for i in range(n):
        words = [draw.choice(WORDS) for _ in range(draw.randint(20, 200))]
        toxic = int(i % 5 == 0)
        for _ in range(toxic * draw.randint(1, 2)):
            words[draw.randrange(len(words))] = draw.choice(INSULTS)
        yield i, " ".join(words), toxic


def test_held_out_texts_are_judged_right(spark):
    rows = [*texts(900, 4), (900, "", 0), (901, None, 1)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(documents, labels.where("doc_id % 4 != 0"))
    found = toxicity.score_toxicity(documents, index).join(labels, "doc_id").where("doc_id % 4 = 0").collect()
    toxic = [r.predicted for r in found if r.toxic]
    clean = [r.predicted for r in found if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.02 * len(clean)


def test_neighbours_match_a_full_search():
    rows = [*texts(60, 9)]
    terms = [np.unique(h, return_counts=True) for h in hashed_words([t.encode() for _, t, _ in rows], ALPHANUMERIC)]
    index = toxicity.ExampleIndex((i, label, t.tobytes(), c.astype(np.int32).tobytes()) for (i, _, label), (t, c) in zip(rows, terms))
    weight = dict(zip(index.terms.tolist(), index.weights.tolist()))

    def vector(found):
        raw = {t: (1 + math.log(c)) * weight[t] for t, c in zip(*(a.tolist() for a in found))}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    vectors = [vector(found) for found in terms]
    want = np.array([[sum(w * b.get(t, 0) for t, w in a.items()) for b in vectors] for a in vectors])
    scores = index.similarities([index.known(found) for found in terms])
    assert np.allclose(scores, want)
    for own, (score, full) in enumerate(zip(scores, want)):
        share, nearest = index.vote(score.copy(), 5, (own, rows[own][2]))
        full[own] = 0
        best = sorted(range(60), key=lambda i: (-round(full[i], 12), i))[:5]
        assert nearest == best
        votes = [(full[i] ** 2, rows[i][2]) for i in best]
        assert math.isclose(share, (sum(w * t for w, t in votes) + index.rate) / (sum(w for w, _ in votes) + 1))


def test_curve_fits_known_probabilities():
    draw = np.random.default_rng(2)
    shares = draw.uniform(0.02, 0.6, 20_000)
    chance = 1 / (1 + np.exp(-(2.5 * np.log(shares / (1 - shares)) + 3)))
    slope, offset = toxicity.fit_curve(shares, (draw.random(20_000) < chance).astype(int))
    assert abs(slope - 2.5) < 0.2 and abs(offset - 3) < 0.3
    assert toxicity.fit_curve(np.array([0.3, 0.3]), np.array([1, 0]))[0] > 0
