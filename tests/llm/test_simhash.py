"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from borehole.llm import simhash
from borehole.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_every_value_has_a_codeword_within_three_bits():
    values = np.random.default_rng(1).integers(0, 1 << 23, 20000)
    errors = simhash._errors()[simhash._syndrome(values)]
    assert np.bitwise_count(errors).max() == 3
    assert not simhash._syndrome(values ^ errors).any()


def test_fingerprints_within_three_bits_share_a_key():
    rng = random.Random(5)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            b ^= 1 << bit
        rows, keys = simhash.candidate_keys(np.array([a, b], np.uint64).view(np.int64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)] + [(7, 7), (3, 2)]
    rng.shuffle(links)
    want = plain_roots({n for e in links for n in e}, links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


@pytest.mark.parametrize("block", [2048, 16])
def test_links_keep_dense_groups_together(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(11)
    fps = {rng.getrandbits(64) for _ in range(50)}
    for centre in list(fps)[:4]:  # dense groups around a few fingerprints
        for _ in range(80):
            fp = centre
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                fp ^= 1 << bit
            fps.add(fp)
    fps = sorted(fps)
    signed = {fp: int(np.array([fp], np.uint64).view(np.int64)[0]) for fp in fps}
    want = plain_roots(signed.values(), [(signed[a], signed[b]) for a, b in combinations(fps, 2)
                                         if (a ^ b).bit_count() <= 3])
    df = spark.createDataFrame([(v,) for v in signed.values()], "fp long")
    links = [tuple(r) for r in simhash.fingerprint_links(df).collect()]
    assert plain_roots(signed.values(), links) == want


def test_keys_are_never_broadcast(spark, tmp_path):
    """The table of fingerprints is small, that of their keys is not."""
    spark.range(1000).selectExpr("xxhash64(id) as fp").write.parquet(str(tmp_path / "fps"))
    links = simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "fps")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_keys_are_made_by_many_tasks(spark, tmp_path, monkeypatch):
    """A small file of fingerprints is one task to read, but not to make their keys."""
    monkeypatch.setattr(simhash, "TASK", 100)
    spark.range(1000).selectExpr("xxhash64(id) as fp").coalesce(1).write.parquet(str(tmp_path / "fps"))
    links = simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "fps")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(fp#\d+L, 11\)", plan)


def test_groups_of_odd_texts(spark):
    rng = random.Random(2)
    words = ["well", "rig", "mud", "Pump", "ДАТА", "été", "bit", "hole", "log", "core"]
    long = " ".join(rng.choice(words) for _ in range(5000))
    texts = [None, "", " \n\t", "One", "one", "two words", long, long + " end", long.upper(), long, "a b c", "a b c d",
             "x" * 50000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(40)]
    rows = [(i * 3 + 1, t, "s") for i, t in enumerate(texts)] + [(1, None, "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    fps = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = plain_roots(fps, [(a, b) for a, b in combinations(fps, 2) if (fps[a] ^ fps[b]).bit_count() <= 3])
    got = simhash.near_duplicates(df).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _, _ in rows)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{fp:016x}" for i, fp in fps.items()}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
