"""Document quality from pairwise preferences.

Each pair of a good and a bad document says that the first is preferred.  A
Bradley-Terry model explains the preferences by the difference of the
documents' strengths, which are linear in measures of their form; it is fitted
by logistic loss on feature differences.  A quantile of the strengths then
separates what to keep.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borehole.llm.common import held_out_fold, stored, table
from borehole.llm.labelled import known_labels
from borehole.session import ship_package

#: Score at which a document counts as good.
KEEP = 0.3
#: A bad document meets about this many good ones.
PAIRS = 24
#: Ranges of strengths in which documents are counted side by side.
RANGES = 64

#: Measures of a text's form.
FEATURES = 9

BYTE = np.arange(256)
UPPER = (BYTE >= 65) & (BYTE <= 90)
LETTER = UPPER | (BYTE >= 97) & (BYTE <= 122) | (BYTE >= 192)  # lead bytes stand for letters beyond ASCII
DIGIT = (BYTE >= 48) & (BYTE <= 57)
SPACE = (BYTE == 32) | (BYTE >= 9) & (BYTE <= 13)
STOPS = np.isin(BYTE, list(b".,;:'\"?()-"))
SYMBOL = (BYTE < 128) & ~(LETTER | DIGIT | SPACE | STOPS)


def features(text: bytes) -> list[float]:
    """Measures of a text's form: none depends on its language or topic."""
    words = text.lower().split()
    if not words:
        return [0.0] * FEATURES
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = max(1, int(counts[LETTER].sum()))
    seen = Counter(words)
    repeats = sum(map(eq, words, words[1:])) / n
    return [min(1.0, int(counts[SYMBOL].sum()) / n), int(counts[UPPER].sum()) / letters,
            int(counts[DIGIT].sum()) / len(text), repeats, math.sqrt(repeats), len(seen) / n,
            max(seen.values()) / n, min(1.0, int(counts[10]) / n), math.log1p(n) / 10]


@dataclass(frozen=True)
class Ranking:
    """Weights of the strengths, the strength that separates good from bad, its quantile and the spread."""

    weights: tuple[float, ...]
    threshold: float
    quantile: float
    spread: float

    def score(self, text: bytes) -> float:
        """Between 0 and 1, growing with the strength; ``KEEP`` at the threshold, 0 without words."""
        if not text.split(None, 1):
            return 0.0
        strength = sum(w * x for w, x in zip(self.weights, features(text), strict=True))
        steps = (strength - self.threshold) / self.spread + math.log(KEEP / (1 - KEEP))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, steps))))


def _measured(spark: SparkSession):
    ship_package(spark)

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    return measure


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the measures of the text, beside the other columns of ``docs``."""
    return docs.withColumn("x", _measured(docs.sparkSession)(F.col("text").cast("binary"))).drop("text")


def _best_cut(strengths: DataFrame, n_good: int, n_bad: int) -> tuple[float, float]:
    """The strength between good and bad with the least error, and the share of documents below it.

    Documents up to each strength are counted in ranges of strengths side by
    side, and the totals of the ranges before are added.
    """
    levels = stored(strengths.groupBy("strength").agg(
        F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")), "quality")
    bounds = levels.agg(F.percentile_approx("strength", [i / RANGES for i in range(1, RANGES)])).first()[0]
    part = sum((F.col("strength") > bound).cast("int") for bound in sorted(set(bounds)))
    levels = levels.withColumn("part", part)
    totals = levels.groupBy("part").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")).collect()
    earlier = levels.sparkSession.createDataFrame(
        [(t.part, sum(o.all_good for o in totals if o.part < t.part), sum(o.all_bad for o in totals if o.part < t.part))
         for t in totals], "part int, good_before long, bad_before long")
    inside = Window.partitionBy("part").orderBy("strength")
    lost = F.sum("good").over(inside) + F.col("good_before")
    dropped = F.sum("bad").over(inside) + F.col("bad_before")
    cuts = levels.join(F.broadcast(earlier), "part").select("strength", lost.alias("lost"), dropped.alias("dropped"))
    error = (n_bad - F.col("dropped")) / n_bad + F.col("lost") / n_good
    best = cuts.where(F.col("lost") + F.col("dropped") < n_good + n_bad).orderBy(error, "strength").first()
    if best is None:  # all are equally strong
        level = levels.first().strength
        return level, 0.0
    above = levels.where(F.col("strength") > best.strength).agg(F.min("strength")).first()[0]
    return (best.strength + above) / 2, (best.lost + best.dropped) / (n_good + n_bad)


def fit_ranking(docs: DataFrame) -> Ranking:
    """Learn from all of ``docs`` (``doc_id, text, label``; 1 good, 0 bad).

    Without documents of both labels there are no preferences; every text with words then counts as good.
    """
    return fit_measured(measured(docs))


def fit_measured(docs: DataFrame) -> Ranking:
    """Like ``fit_ranking``, from the measures ``x`` of the texts."""
    known = stored(docs.select("doc_id", "label", "x"), "quality")
    n_bad = known.where("label = 0").count()
    n_good = known.where("label = 1").count()
    if not n_bad or not n_good:
        return Ranking((0.0,) * FEATURES, -1.0, 0.0, 1.0)
    group = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n_good // PAIRS)))
    good = known.where("label = 1").select(group.alias("g"), F.col("x").alias("good"), "doc_id")
    bad = known.where("label = 0").select(group.alias("g"), F.col("x").alias("bad"))
    swapped = F.col("doc_id") % 2 == 0  # the loss needs both outcomes; the order of a pair is arbitrary
    difference = F.zip_with("good", "bad", lambda a, b: F.when(swapped, b - a).otherwise(a - b))
    pairs = good.join(bad, "g").select(
        array_to_vector(difference).alias("features"), F.when(swapped, 0.0).otherwise(1.0).alias("label"))
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=60).fit(pairs)
    weights = tuple(map(float, fitted.coefficients))
    strength = sum((F.col("x")[i] * w for i, w in enumerate(weights)), F.lit(0.0))
    strengths = known.where("label in (0, 1)").select("label", strength.alias("strength"))
    threshold, quantile = _best_cut(strengths, n_good, n_bad)
    spread = strengths.agg(F.stddev_pop("strength")).first()[0]
    return Ranking(weights, threshold, quantile, max(spread / 4, 1e-9))


def quality_score(spark: SparkSession, ranking: Ranking, text: str | Column = "text") -> Column:
    """Score of each text; null and empty texts score 0."""
    ship_package(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([ranking.score(t.as_py() or b"") for t in texts], pa.float64())

    column = F.col(text) if isinstance(text, str) else text
    return score.asNondeterministic()(column.cast("binary"))  # so Spark computes it once


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the stored documents, learnt from the labels outside the held-out fold."""
    docs, held_out = table(spark, root, "documents"), held_out_fold(0)
    labels = known_labels(table(spark, root, "labels"), "quality", ~held_out)
    texts = docs.where(~held_out).select(F.col("doc_id").cast("long"), "text")
    ranking = fit_measured(measured(texts).join(labels, "doc_id"))  # measures are shuffled, texts are not
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, ranking).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP).cast("int"))
