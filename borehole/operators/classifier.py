"""Rig activity from drilling channels: a random forest trained with Spark MLlib.

Samples whose ACTC code is missing can be labelled from the channels that
describe what the rig is doing (hook load, weight on bit, rotation, torque,
pressure, flow, penetration rate, block position).  Training and scoring are
distributed MLlib jobs; features are built by one pivot-free aggregation per
sample.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borehole.session import materialize

# Channels used as features.
FEATURE_CHANNELS = ("HKLA", "WOBA", "RPMA", "TQA", "SPPA", "MFIA", "ROPA", "BPOS")
# Stand-in for a missing reading; far outside every channel's physical range.
MISSING = -1.0e6
# Training rows lie in this many partitions, so that the forest's random draws don't depend on the cluster.
TRAINING_PARTITIONS = 16


def labelled_samples(index: DataFrame, values: DataFrame, activity_codes: DataFrame,
                     record_id: int = 1, channels=FEATURE_CHANNELS) -> DataFrame:
    """Record samples with exactly one distinct known ACTC code and their channel readings.

    Repeated readings count once; a channel with two different readings
    takes their mean.  Absent or null readings become ``MISSING`` plus a
    presence flag, so the trees can split on absence.
    """
    idx = index.filter(F.col("record_id") == record_id).select("wellbore_id", "id", "date")
    vals = values.filter((F.col("record_id") == record_id) & F.col("mnemonic").isin("ACTC", *channels)).select(
        "wellbore_id", F.col("idx_id").alias("id"), "mnemonic", "value").distinct()
    joined = vals.join(idx.dropDuplicates(["wellbore_id", "id"]), ["wellbore_id", "id"], "inner")
    aggs = [F.count_distinct(F.when(F.col("mnemonic") == "ACTC", F.col("value"))).alias("_codes"),
            F.max(F.when(F.col("mnemonic") == "ACTC", F.col("value"))).alias("_code")]
    for ch in channels:
        aggs.append(F.avg(F.when(F.col("mnemonic") == ch, F.col("value"))).alias(ch))
    per_sample = joined.groupBy("wellbore_id", "id", "date").agg(*aggs)
    known = activity_codes.select(F.col("id").cast("double").alias("_code")).distinct()
    labelled = (per_sample.filter(F.col("_codes") == 1)
                .join(known, "_code", "left_semi")
                .withColumn("label", F.col("_code")))
    feats = []
    for ch in channels:
        feats += [F.coalesce(F.col(ch), F.lit(MISSING)).alias(f"f_{ch}"),
                  F.col(ch).isNotNull().cast("double").alias(f"has_{ch}")]
    return labelled.select("wellbore_id", "id", "date", "label", *feats)


def train_and_predict(samples: DataFrame, split: datetime, seed: int = 42,
                      trees: int = 60, depth: int = 10) -> DataFrame:
    """Train on samples dated before ``split``; predict those on or after it.

    The forest counts every class up to the highest label in every node, so it
    learns the position of a code among the codes present instead of the code.
    """
    cut = F.lit(split.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    features = [c for c in samples.columns if c.startswith("f_") or c.startswith("has_")]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    codes = sorted(row.label for row in samples.select("label").distinct().collect())
    place = F.array_position(F.array(*map(F.lit, codes)), F.col("label")) - 1
    forest = RandomForestClassifier(labelCol="place", featuresCol="features", numTrees=trees,
                                    maxDepth=depth, seed=seed, maxBins=64)
    train = (samples.filter(F.col("date") < cut).withColumn("place", place.cast("double")).repartition(TRAINING_PARTITIONS, "wellbore_id", "id")
             .sortWithinPartitions("wellbore_id", "id", "date"))
    test = samples.filter(F.col("date") >= cut)
    model = Pipeline(stages=[assembler, forest]).fit(train)
    scored = model.transform(test)
    return scored.select("wellbore_id", "id", F.col("label").cast("int").alias("actual_code"),
                         F.get(F.array(*map(F.lit, codes)), F.col("prediction").cast("int")).cast("int").alias("predicted_code"))


def rig_activity_classifier(index: DataFrame, values: DataFrame, activity_codes: DataFrame,
                            split: datetime, seed: int = 42) -> DataFrame:
    samples = materialize(labelled_samples(index, values, activity_codes))  # training reads them several times
    return train_and_predict(samples, split, seed)
