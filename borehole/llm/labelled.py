"""Labelled documents, on which the text classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents in a sample at most.
SAMPLE = 8_000


def known_labels(labels: DataFrame, label: str, learn_from: Column | None = None) -> DataFrame:
    """``doc_id, label`` of every labelled document, the largest of its labels.

    ``learn_from`` restricts the documents by conditions on ``doc_id``.  Rows without a label don't count.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).dropna()
    if learn_from is not None:
        known = known.where(learn_from)
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | None = None,
                    size: int = SAMPLE) -> DataFrame:
    """``doc_id, text, label`` of up to ``size`` labelled documents, the same ones on every run.

    The labels, those of ``known_labels``, are cut to size before they meet the
    documents, so their broadcast is bounded and the texts are not shuffled.
    """
    chosen = known_labels(labels, label, learn_from).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
