"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from borehole.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k=10):
    found = [(i, Counter(plain_terms(text))) for i, text in docs]
    found = [(i, terms) for i, terms in found if terms]
    total, documents = sum(sum(t.values()) for _, t in found), len(found)
    holding = Counter(term for _, terms in found for term in terms)
    out = []
    for item, text in items:
        scores = []
        for i, terms in found:
            m = 100 - 90 + 90 * sum(terms.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 8 * m)) for t in set(plain_terms(text)) if t in terms)
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_scoring_every_document(spark):
    rng = random.Random(9)
    words = [f"{c}{n}" for c in "abCDé" for n in range(12)]
    common = lambda: words[min(int(rng.expovariate(0.12)), len(words) - 1)]
    docs = [(i, " ".join(common() for _ in range(rng.randint(1, 60)))) for i in range(500)]
    docs += [(i, docs[7][1]) for i in range(500, 560)]  # copies tie
    docs += [(600, None), (601, ""), (602, " .,! \n"), (603, "Ünïcode_c1-C1 " * 3000), (604, "\x7fa1{a1}")]
    items = [(i, " ".join(common() for _ in range(rng.randint(1, 12)))) for i in range(25)]
    items += [(30, None), (31, "?"), (32, "never seen"), (33, docs[7][1]), (34, "Ünïcode"), (35, "c1")]
    got = lexical.ranked_search(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
                                spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a"), (None, "a"), (3, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A b"), (1, "a")], "item_id long, text string")
    assert [r.doc_id for r in lexical.ranked_search(docs.unionByName(docs.selectExpr("doc_id + 1 as doc_id", "'z' as text")),
                                                    items).collect()] == [3, 3]
    assert lexical.ranked_search(docs.limit(0), items).count() == 0
    assert lexical.ranked_search(docs, items.limit(0)).count() == 0


def test_items_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical, "ITEM_BYTES", 8)
    docs, items = [(i, f"w{i} w{i + 1}") for i in range(20)], [(i, f"w{i}") for i in range(1, 12)]
    got = lexical.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_treap_finds_best_columns():
    rng = np.random.default_rng(2)
    grid = np.where(rng.random((37, 300)) < 0.1, rng.integers(1, 50, (37, 300)), 0)
    rows, columns = np.nonzero(grid)
    treap = lexical.Treap.build(rows, columns, grid[rows, columns])
    for _ in range(20):
        asked = np.sort(rng.choice(37, 6, replace=False))
        sums = grid[asked].sum(0)
        order = np.lexsort((np.arange(300), -sums))[:9]
        got = lexical.best_columns(treap, asked, 9)
        assert got[0].tolist() == order[sums[order] > 0].tolist() and got[1].tolist() == sums[got[0]].tolist()


def test_stored_documents(spark, root):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    want = plain_search(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert sorted(map(tuple, lexical.benchmark_matches(spark, root).collect())) == want
