"""Severity of toxic language by ordinal regression.

Grades are ordered: a text exceeds grade k with the probability
``sigmoid(strength - threshold_k)``.  All thresholds share one set of weights
over sparse features, the frequencies of words and word beginnings.  The
expected severity is the sum of those probabilities.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from borehole.llm.common import beside, stored, table, unpacked
from borehole.llm.labelled import labelled_sample
from borehole.session import ship_package

BEGINNINGS = range(3, 8)
#: Features that the model weighs at most, and how many texts of the sample must show one.
FEATURES = 20_000
SHOWN_IN = 3
#: Size of the threshold features against word frequencies, so that regularisation hardly holds thresholds back.
THRESHOLD = 10.0
#: Grades of toxic texts where labels only say yes or no.
GRADES = 3
#: Tasks that share the work on the sample.
PARTS = 12
#: Distinct words that a task remembers.
REMEMBERED = 60_000
LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Hashed features of a word as it stands between white space: itself and its beginnings."""
    found = []
    for part in LETTERS.findall(word.lower()):
        found.append(crc32(part.encode() + b" "))
        found += [crc32(part[:n].encode()) for n in BEGINNINGS if n <= len(part)]
    return found


class WordWeights(dict):
    """Maps a word to the sum of its features' weights, worked out on first sight."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        value = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) < REMEMBERED and len(word) < 40:
            self[word] = value
        return value


@dataclass(frozen=True)
class Severity:
    """Weights of the features and one threshold between each grade and the next."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]


def _strength(spark: SparkSession, model: Severity, text: str | Column) -> Column:
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model.weights)
    held: dict[str, WordWeights] = {}

    @F.arrow_udf("double")
    def strength(texts: pa.Array) -> pa.Array:
        if "words" not in held:
            held["words"] = WordWeights(shared.value)
        weight, out = held["words"].__getitem__, []
        for text in texts:
            words = (text.as_py() or "").split()
            out.append(100 * sum(map(weight, words)) / max(1, len(words)))
        return pa.array(out, pa.float64())

    return strength.asNondeterministic()(text)  # so Spark computes it once for all thresholds


def telling_features(sample: DataFrame) -> dict[int, float]:
    """The features that toxic and clean texts of the sample show unequally often, with the log of the ratio."""
    ship_package(sample.sparkSession)

    @F.arrow_udf("array<long>")
    def shown(texts: pa.Array) -> pa.Array:
        return pa.array([np.fromiter({f for w in set((t.as_py() or "").split()) for f in word_features(w)}, np.int64)
                         for t in texts], pa.list_(pa.int64()))

    toxic = (F.col("label") > 0).cast("long")
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum(toxic), F.lit(0)).alias("toxic")).first()
    ratio = (F.log((F.col("toxic") + 1) / (totals.toxic + 2))
             - F.log((F.col("n") - F.col("toxic") + 1) / (totals.n - totals.toxic + 2)))
    return {r.feature: r.ratio for r in sample.select(F.explode(shown("text")).alias("feature"), toxic.alias("toxic"))
            .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
            .where(F.col("n") >= SHOWN_IN).select("feature", "n", ratio.alias("ratio")).where("abs(ratio) > 1")
            .orderBy(F.desc(F.sqrt("n") * F.abs("ratio")), "feature").limit(FEATURES).collect()}


def fit_severity(sample: DataFrame, ratios: dict[int, float], iterations: int = 60) -> Severity:
    """Fit the model to a bounded sample ``text, label`` with grades 0, 1, 2, ...

    One logistic regression covers all thresholds: each text appears once per
    threshold, labelled by whether its grade lies above it.  Frequencies are
    scaled by ``ratios``, which say how telling a feature is; that leaves little
    to chance finds.
    """
    top = sample.agg(F.max("label")).first()[0] or 0
    if top < 1:
        raise ValueError("the labels hold a single grade")
    places = {feature: i for i, feature in enumerate(sorted(ratios))}
    width = len(places)

    known: dict[str, tuple[tuple[int, float], ...]] = {}  # in a task: the telling features of words it has seen

    def vectors(text: str) -> list[SparseVector]:
        words = (text or "").split()
        found: dict[int, float] = defaultdict(float)
        for word in words:
            if word not in known:
                known[word] = tuple((places[f], ratios[f]) for f in word_features(word) if f in places)
            for place, ratio in known[word]:
                found[place] += 100 * ratio / len(words)
        return [SparseVector(width + top, {**found, width + k: THRESHOLD}) for k in range(top)]

    rows = stored(sample.select("label", F.posexplode(F.udf(vectors, ArrayType(VectorUDT()))("text"))).select(
        F.col("col").alias("features"), (F.col("label") > F.col("pos")).cast("double").alias("label")), "toxicity")
    fitted = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-5, maxIter=iterations).fit(rows)
    weights = fitted.coefficients.toArray().tolist()
    return Severity({f: weights[i] * ratios[f] for f, i in places.items()}, tuple(-THRESHOLD * w for w in weights[width:]))


def graded(sample: DataFrame, ratios: dict[int, float], grades: int = GRADES) -> DataFrame:
    """Refine yes-or-no labels to grades 0 to ``grades``.

    A first model ranks the toxic texts of the sample by strength; equal
    shares of them, from weak to strong, get the grades from 1 up.
    """
    strength = _strength(sample.sparkSession, fit_severity(sample, ratios), "text")
    ranked = stored(sample.withColumn("strength", strength), "toxicity")
    cuts = ranked.where("label > 0").agg(F.percentile("strength", F.array(
        *(F.lit(i / grades) for i in range(1, grades)))).alias("cuts")).first().cuts
    grade = sum((F.col("strength") > cut).cast("int") for cut in cuts)
    return ranked.withColumn("label", F.when(F.col("label") > 0, grade + 1).otherwise(0)).drop("strength")


def severity(docs: DataFrame, model: Severity) -> DataFrame:
    """``docs`` with ``expected_severity`` and ``toxic``, true where a grade above 0 is the likelier.

    The two replace columns of these names.  Null and empty texts, which hold no words, get the severity of a text
    without any sign of toxicity.
    """
    above = [1 / (1 + F.exp(F.lit(t) - F.col("strength"))) for t in model.thresholds]
    rows = beside(docs, _strength(docs.sparkSession, model, "text").alias("strength"))
    return unpacked(rows, docs.drop("expected_severity", "toxic"), expected_severity=sum(above[1:], above[0]),
                    toxic=above[0] > 0.5)


def learn_severity(docs: DataFrame, labels: DataFrame) -> Severity:
    """A model from the ``toxic`` labels (0 or 1) of a bounded sample of ``docs``.

    Without labelled documents of both kinds there is nothing to learn from; the model then finds no text toxic.
    """
    sample = stored(labelled_sample(docs, labels, "toxic").repartition(PARTS, "doc_id"), "toxicity")
    if sample.select((F.col("label") > 0).alias("toxic")).distinct().count() < 2:
        return Severity({}, (float("inf"),) * GRADES)
    ratios = telling_features(sample)
    return fit_severity(graded(sample, ratios), ratios)


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of the stored documents, and which of them are toxic."""
    docs = table(spark, root, "documents")
    model = learn_severity(docs, table(spark, root, "labels"))
    return severity(docs.select("doc_id", "text"), model).select("doc_id", "expected_severity", "toxic")
