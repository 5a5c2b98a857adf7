"""Nearest neighbours against a plain comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np

from borehole.llm import nearest

SCHEMA = "vec_id long, embedding array<double>, score int"


def plain_nearest(vectors, queries, k):
    """Distances by definition, one pair at a time."""
    out = []
    for q in queries:
        ranked = sorted((math.sqrt(math.fsum((a - b) ** 2 for a, b in zip(v, vectors[q], strict=True))), i)
                        for i, v in vectors.items() if i != q)
        out += [(q, rank, i, distance) for rank, (distance, i) in enumerate(ranked[:k], 1)]
    return out


def same(got, want):
    got = sorted(map(tuple, got))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12, atol=0)


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VALUES", 60)
    monkeypatch.setattr(nearest, "TILE", 7)
    monkeypatch.setattr(nearest, "PAIRS", 5)
    rng = random.Random(3)
    vectors = {i: [rng.gauss(0, 1) for _ in range(6)] for i in range(150)}
    vectors |= {i: vectors[0] for i in range(150, 190)}  # many copies tie
    vectors |= {i: [x + 1e-7 * i for x in vectors[1]] for i in range(190, 220)}  # closer than rounding tells apart
    vectors |= {220: [1e6] * 6, 221: [1e-9, 0, 0, 0, 0, 0]}
    unusable = [(900, None, 1), (920, [0.0] * 6, 1), (940, [1.0, None, 1, 1, 1, 1], 1), (960, [math.nan] * 6, 1),
                (980, [math.inf] * 6, 1), (None, [1.0] * 6, 1), (1000, [], 1)]
    rows = [(i, v and [None if x is None else float(x) for x in v], s) for i, v, s in
            [(i, v, 1) for i, v in vectors.items()] + unusable]
    table = spark.createDataFrame(rows, SCHEMA)
    usable = nearest.usable_vectors(table)
    assert usable.count() == len(vectors)
    got = nearest.nearest(usable.where("vec_id % 20 = 0"), usable, 7).collect()
    same(got, plain_nearest(vectors, range(0, 222, 20), 7))


def test_few_and_no_vectors(spark):
    usable = nearest.usable_vectors(spark.createDataFrame([(0, [3.0, 0.0], 1), (1, [0.0], 1), (2, [0.0, 4.0], 1)], SCHEMA))
    assert [tuple(r) for r in nearest.nearest(usable.where("vec_id = 0"), usable).collect()] == [(0, 1, 2, 5.0)]
    short = nearest.usable_vectors(spark.createDataFrame([(0, [3.0, 4.0], 1), (1, [3.0], 1)], SCHEMA))
    assert [tuple(r) for r in nearest.nearest(short.where("vec_id = 0"), short).collect()] == [(0, 1, 1, 4.0)]
    assert nearest.nearest(usable.limit(0), usable).count() == 0
    assert nearest.nearest(usable, usable.limit(0)).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(40, 64)), rng.normal(size=(50, 64)) * 10.0 ** rng.integers(-6, 6, (50, 1))
    b[:10] = a[:10]
    lower, upper = nearest.distance_bounds(nearest.Rounded.of(a), nearest.Rounded.of(b))
    true = np.linalg.norm(a[:, None] - b, axis=2)
    assert (lower <= true).all() and (true <= upper).all()


def test_stored_vectors(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    vectors = {r.vec_id: [float(x) for x in r.embedding] for r in rows if r.embedding and any(r.embedding)}
    same(nearest.closest_vectors(spark, root).collect(),
         plain_nearest(vectors, sorted(i for i in vectors if i % 100 == 0), 10))
