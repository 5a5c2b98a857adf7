"""The language model against sums over all state sequences and plain counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from borehole.llm import hmm

SCHEMA = "doc_id long, text string, n long"


def small_model(states=3):
    rng = np.random.default_rng(2)
    even = lambda *shape: (x := rng.uniform(0.1, 1, shape)) / x.sum(-1, keepdims=True)
    return hmm.Model(even(states), even(states, states), even(states, hmm.CLASSES).T)


def test_recursions_equal_the_sum_over_all_state_sequences():
    model = small_model()
    sequences = [np.array(s) for s in ([4], [1, 2, 3], [1, 1, 4095, 2], [7, 9], [1, 2, 3])]
    side = hmm.Parallel(sequences, model)
    starts, moves, emissions = hmm.Parallel(sequences, model).expected()
    want_starts, want_moves, want_emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((3, hmm.CLASSES))
    for found, seen in zip(side.forward(), sequences, strict=True):
        odds = {}
        for path in product(range(3), repeat=len(seen)):
            p = model.start[path[0]] * math.prod(model.emit[c, k] for c, k in zip(seen, path, strict=True))
            odds[path] = p * math.prod(model.move[a, b] for a, b in zip(path, path[1:], strict=False))
        total = sum(odds.values())
        assert found == pytest.approx(math.log(total))
        for path, p in odds.items():
            want_starts[path[0]] += p / total
            for a, b in zip(path, path[1:], strict=False):
                want_moves[a, b] += p / total
            for c, k in zip(seen, path, strict=True):
                want_emissions[k, c] += p / total
    np.testing.assert_allclose(starts, want_starts)
    np.testing.assert_allclose(moves, want_moves)
    np.testing.assert_allclose(emissions, want_emissions, atol=1e-12)


@pytest.mark.parametrize("frequent", [hmm.FREQUENT, 5, 0])
def test_counts_and_gain_over_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(hmm.frequent_words, "__defaults__", (frequent,))
    rng = random.Random(9)
    tongues = ["the rig and well of mud".split(), "der Turm und Öl die Pumpe".split()]
    rows = [(i, " ".join(rng.choice(tongues[i % 2]) for _ in range(rng.randint(1, 60))), 0) for i in range(120)]
    rows += [(500, None, 1), (501, "", 1), (502, "unseen words ", 1), (503, "word " * 3000, None), (503, "The THE", 2)]
    got = hmm.language_scores(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 != 1).collect()
    tokens = lambda text: ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()] + [None]
    counts = Counter(t for i, text, _ in rows if i % 5 != 1 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    want = sorted((i, len(tokens(x)), sum(counts[t] > 0 for t in tokens(x)), total,
                   round(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens(x)), 6))
                  for i, x, _ in rows)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    unseen = [r for r in got if r.doc_id < 500 and r.doc_id % 5 == 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score <= 0 for r in got)


def test_without_rows_to_learn_from(spark):
    one = spark.createDataFrame([(1, "a b", 0)], SCHEMA)
    row = hmm.language_scores(one, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert hmm.language_scores(one.limit(0), F.lit(True)).count() == 0
