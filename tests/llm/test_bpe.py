"""Token ids against a public encoder for the same ranks, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from borehole.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS))


def test_ids_equal_those_of_another_encoder(ranks):
    other = tiktoken.Encoding("other", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = bpe.Encoder(ranks), random.Random(1)
    letters = "ab'sredt  \n\t\r\x1c\x1f\x85　 1²½Ⅳ五é!?.,_'ll'  xyzABC🙂́"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(20000)]
    texts += ["a" * 5000, "ab" * 3000 + "! " * 100, "".join(rng.choice("abcdeth") for _ in range(20000)), "", "é" * 99,
              "<|endoftext|>", "".join(rng.choice("thinge") for _ in range(95))]
    got = encoder.encode(texts)
    assert [np.frombuffer(i, np.int32).tolist() for i in got] == [other.encode_ordinary(t) for t in texts]


def test_round_trip_of_odd_rows(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "STRETCH", 20)
    rows = [(1, "The rig  drills.\n", 0), (2, None, None), (3, "", 1), (4, "Скважина ½ глубже", 1), (4, "x" * 3000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    coded = docs.withColumn("ids", bpe.encoder(spark, ranks)("text")).withColumn("back", bpe.decoder(spark, ranks)("ids"))
    got = sorted((r.doc_id, bytes(r.back).decode()) for r in coded.collect())
    assert got == sorted((i, t or "") for i, t, _ in rows)
    assert coded.where(F.size("ids") == 0).count() == 2
    assert {r.round_trip for r in bpe.tokenised(docs).collect()} == {True}
    assert bpe.tokenised(docs.limit(0)).count() == 0


def test_texts_are_coded_by_one_python_worker_per_task(spark):
    """Workers stay in memory after their task, so encoding and decoding share one."""
    docs = spark.createDataFrame([(1, "The rig drills.")], "doc_id long, text string")
    plan = bpe.tokenised(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
