"""Mixing sources to target weights.

A mix takes a stated number of words from each source: the sources share the
budget by weight, but none is repeated beyond a stated number of epochs.  The
documents of a source are put in hash-random order, running word counts tell
where its budget ends, and the mix cuts there, to the word.

Everything is DataFrame expressions.  A source's random order is a range of
hash values cut into buckets of similar row counts; running counts are offsets
of buckets plus counts within one, so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borehole.llm.common import WORD, beside, stored, table, unpacked

WEIGHTS = (5, 2, 1)
SHARE = 1.5
EPOCHS = 2
#: Rows of a source that are put in order together.
BUCKET = 256

#: Splits a text after the white space that follows a word.
AFTER_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   epochs: float = EPOCHS) -> DataFrame:
    """``source, source_no, source_size, n_docs, target`` from one row per document (``source, size``).

    Sources in code-point order, null last, take the weights in turn and
    share ``share`` times all words.  Where a source would exceed ``epochs``
    times its size it stops there and the others share the rest by weight:
    with sources in the order of the share at which they fill up, each one's
    own share is what its predecessors leave over the weights still open.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.col("source_no") - 1) % len(weights) + 1
    full = F.col("source_size") * float(epochs)
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.col("source_no"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = F.col("left") / F.col("open")
    return (per_source
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
            .withColumn("full", full)
            .withColumn("budget", F.sum("source_size").over(everything) * float(share))
            .withColumn("left", F.col("budget") - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(onward))
            # the first source that does not fill up sets the level for all after it; theirs are lower
            .withColumn("level", F.max(F.when(level * F.col("weight") <= F.col("full"), level)).over(everything))
            .select("source", "source_no", "source_size", "n_docs",
                    F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target")))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             epochs: float = EPOCHS, seed: int = 17) -> DataFrame:
    """How many words the mix takes of every document (``doc_id, text, source``).

    Returns ``doc_id, size, source_size, target, taken``.  A target beyond the
    source's size takes every document once or more and a random part once
    again; the document at the cut is taken in part.  The order depends on
    ``doc_id`` and ``seed`` alone, so reruns agree.  Texts without words take
    no budget.  Repeated rows count as documents of their own, a null source
    is a source, and an empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size")),
                   "mixture")
    targets = source_targets(sizes, weights, share, epochs)
    key = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 30))
    buckets = F.ceil(F.col("n_docs") / BUCKET)
    placed = (sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop("source")
              .withColumn("key", key)
              .withColumn("bucket", F.floor(F.col("key") * buckets / F.lit(1 << 30))))
    offsets = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("in_bucket"))
               .withColumn("offset", F.sum("in_bucket").over(Window.partitionBy("source_no").orderBy("bucket"))
                           - F.col("in_bucket")))
    within = Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    ordered = placed.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size")
    start = F.col("offset") + F.col("inner")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (ordered.join(offsets.select("source_no", "bucket", "offset"), ["source_no", "bucket"])
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated or left out as ``mix_plan`` says.

    The document at a source's cut keeps its first words.  ``docs`` has the
    columns ``doc_id, text, source, n_chars``; others are carried along.  Texts
    without words appear once if the mix takes their whole source, else never.
    Rows that share a ``doc_id`` all appear as often as the one taken most;
    rows without one are told apart by text and source.
    """
    identity = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", "source"))
    plan = mix_plan(docs.select(identity.alias("doc_id"), "text", "source"), **options)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(
        (F.col("target") >= F.col("source_size")).cast("long"))
    words = F.col("taken") - whole * F.col("size")
    times = (whole + (words > 0).cast("long")).cast("int")
    counts = plan.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in ("size", "taken", "target", "source_size")))
    source = F.col("row")["text"]
    pieces = F.split(source, AFTER_WORD)
    lead = source.rlike(r"^[\x20\x09-\x0D]").cast("int")  # then the first piece holds no word
    start = F.array_join(F.slice(pieces, F.lit(1), (words + lead).cast("int")), "")
    text = F.when((F.col("copy") > whole) & (words > 0), start).otherwise(source)
    mixed = (beside(docs, identity.alias("doc_id")).join(counts, "doc_id").where(times > 0)
             .withColumn("copy", F.explode(F.sequence(F.lit(1), times))).withColumn("text", text))
    length = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return unpacked(mixed, docs, text=F.col("text"), **length)


def mixture_plan(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents mixed to one and a half times their words."""
    return mix_plan(table(spark, root, "documents"))
