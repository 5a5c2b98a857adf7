"""From raw documents to training tokens.

Stages run in order, each on what its predecessor kept: toxic documents go,
one document of each near-duplicate group stays, personal data is masked, the
sources are mixed to their weights, and the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from borehole.llm import bpe, mixture, pii, simhash, toxicity
from borehole.llm.common import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language, by a model learnt from the labelled ones among them.

    Texts without words are clean; without labels of both kinds every document stays.
    """
    model = toxicity.learn_severity(docs, table(spark, sf_dir, "labels"))
    return toxicity.severity(docs, model).where("not toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``.

    Texts without words are one group; rows without an id all stay.
    """
    return simhash.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with emails, IP addresses, card and phone numbers replaced by their kind; null texts stay null."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target weights: documents are repeated, left out or, at a source's cut, shortened.

    Texts without words stay only where their whole source is taken.
    """
    return mixture.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ``ids`` in place of ``text``, and ``round_trip``: whether they decode to it.  A null text has no ids."""
    return bpe.tokenised(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written before the next one reads it.

    Extra columns are carried along.  Without documents the result is empty.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
