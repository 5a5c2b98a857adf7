"""Fill-in-the-middle texts against a plain cut and an exact round trip."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np

from borehole.llm import infill

SCHEMA = "doc_id long, text string, form int"


def plain_infill(doc_id, text):
    """``n, form, prefix_chars, middle_chars, output`` by the definition."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_cuts(spark, monkeypatch):
    monkeypatch.setattr(infill, "STRETCH", 500)
    monkeypatch.setattr(infill, "LONGEST_SEGMENT", 16)
    rng = random.Random(1)
    texts = ["".join(rng.choice("abcZ  \n.é𝒳ſ<>PSM[`{@") for _ in range(rng.randint(0, 80))) for _ in range(400)]
    texts += [None, "", "a", "x" * 100_000, "y" * 900 + " " * 900 + "z" * 900, "a <P> b", "<S>", "<M", "<P<S>", "\r\n\x00\t"]
    rows = [*enumerate(texts), (None, "no id here"), (5, "twice"), (5, "twice")]
    made = infill.infilled(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).coalesce(2))
    made = made.withColumn("back", infill.restored("output", "form")).collect()
    assert len(made) == len(rows)
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_infill(r.doc_id, r.text)
        assert r.back == r.text
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert infill.infilled(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_is_exact():
    rng = np.random.default_rng(4)
    for steps in (rng.integers(1, 4, 5000), rng.integers(1, 4, 5000) ** 9, np.ones(3000, int), np.array([7]), np.array([], int)):
        offsets = np.append(0, np.cumsum(steps))
        index = infill.RankIndex.fit(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    even = infill.RankIndex.fit(np.arange(0, 30_000, 3))
    assert len(even.first) <= 10 and not even.residuals.any()


def test_stored_documents(spark, root):
    digest = lambda text: sha256((text or "").encode()).hexdigest()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = infill.infill_digests(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        n, form, prefix, middle, output = plain_infill(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (n, form, prefix, middle, digest(output), digest(texts[r.doc_id]))
