"""Quality and toxicity models on small texts made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from borehole.llm import quality, toxicity

WORDS = "the well was drilled deeper and mud returned with cuttings over night shift crew".split()
#: Made-up insults: they only need to be rare elsewhere.
INSULTS = ["blorp", "blorpish", "zagnut"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def split(rows):
    return [r for i, r in enumerate(rows) if i % 4], [r for i, r in enumerate(rows) if not i % 4]


def test_quality_ranks_unseen_texts(spark):
    rng = random.Random(1)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: " ".join([t.split()[0]] * 30)]
    rows = [(i, rng.choice(junk)(t) if i % 5 == 0 else t, int(i % 5 != 0)) for i in range(300) for t in [prose(rng, 30)]]
    known, unseen = split(rows)
    ranking = quality.fit_ranking(spark.createDataFrame(known, "doc_id long, text string, label int"))
    odd = [(1000, None, 0), (1001, "", 0), (1002, " \n", 0)]
    df = spark.createDataFrame(unseen + odd, "doc_id long, text string, label int")
    got = df.select("label", quality.quality_score(spark, ranking).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= quality.KEEP) == r.label for r in got) >= 0.97 * len(got)
    for one_sided in (df.where("label = 0"), df.limit(0)):
        silent = quality.fit_ranking(one_sided)
        assert silent.score(b"some words") >= quality.KEEP and silent.score(b" ") == 0


def test_quality_learns_from_every_label(spark, tmp_path):
    """Among 12,000 made-up documents the few bad ones come last in the order of hashed ids."""
    last = spark.range(12_000).orderBy(F.xxhash64("id").desc()).limit(300).select("id", F.lit(0).alias("bad"))
    rows = spark.range(12_000).join(last, "id", "left").select(F.col("id").alias("doc_id"), "bad")
    text = F.concat_ws(" ", F.lit("the crew drilled"), F.when(F.col("bad").isNull(), "deeper over night").otherwise("| # | # | #"))
    rows.select("doc_id", text.alias("text")).write.parquet(str(tmp_path / "documents.parquet"))
    rows.select("doc_id", F.coalesce("bad", F.lit(1)).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    got = quality.document_quality(spark, str(tmp_path)).join(rows, "doc_id")
    assert got.where("predicted <> coalesce(bad, 1)").count() == 0


def test_strengths_are_cut_where_the_error_is_least(spark):
    rng = random.Random(5)
    rows = [(round(rng.gauss(label, 0.6), 1), label) for label in (0, 1, 1) for _ in range(300)]
    strengths = spark.createDataFrame(rows, "strength double, label int")

    def error(cut):
        return sum(s > cut for s, label in rows if not label) / 300 + sum(s <= cut for s, label in rows if label) / 600

    levels = sorted({s for s, _ in rows})
    at = min(range(len(levels) - 1), key=lambda i: error(levels[i]))
    cut, share = quality._best_cut(strengths, 600, 300)
    assert cut == (levels[at] + levels[at + 1]) / 2 and share == sum(s <= levels[at] for s, _ in rows) / 900
    assert quality._best_cut(strengths.where("strength = 0.5"), 1, 1) == (0.5, 0.0)


def test_severity_grows_with_grades(spark):
    rng = random.Random(2)

    def text(grade):
        words = prose(rng, 40).split()
        for i in rng.sample(range(40), 4 * grade):
            words[i] = rng.choice(INSULTS)
        return " ".join(words)

    known, unseen = split([(i, text(i // 4 % 4), i // 4 % 4) for i in range(400)])
    sample = spark.createDataFrame(known, "doc_id long, text string, label int")
    model = toxicity.fit_severity(sample, toxicity.telling_features(sample))
    assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(model.thresholds)
    df = spark.createDataFrame(unseen + [(900, None, 0), (901, "", 0)], "doc_id long, text string, label int")
    got = toxicity.severity(df, model).collect()
    assert sum(r.toxic == (r.label > 0) for r in got) >= 0.97 * len(got)
    by_grade = [sum(s) / len(s) for g in range(4) for s in [[r.expected_severity for r in got if r.label == g]]]
    assert by_grade == sorted(by_grade) and by_grade[3] - by_grade[0] > 1.5


def test_yes_or_no_labels_become_grades(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 30) + " blorp" * (i % 4), int(i % 4 > 0)) for i in range(200)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    got = toxicity.graded(sample, toxicity.telling_features(sample), grades=3).groupBy("label").count().collect()
    assert {r.label for r in got} >= {0, 1, 3}
    empty = toxicity.labelled_sample(sample.limit(0), sample.select("doc_id", F.col("label").alias("toxic")), "toxic")
    assert empty.count() == 0


def test_severity_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a blorp"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, 0), (2, 0)]):
        model = toxicity.learn_severity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [(r.expected_severity, r.toxic) for r in toxicity.severity(docs, model).collect()] == [(0, False)] * 2
    clash = docs.selectExpr("*", "'a' as strength", "'b' as `row`", "'c' as toxic")
    got = toxicity.severity(clash, model)
    assert got.columns == ["doc_id", "text", "strength", "row", "expected_severity", "toxic"]
    assert {(r.strength, r.row, r.toxic) for r in got.collect()} == {("a", "b", False)}


def test_severity_grows_with_planted_doses(spark, root):
    """Clean stored documents get more and more words of toxic ones."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.learn_severity(docs, labels)
    known = docs.join(labels, "doc_id").where("text is not null").orderBy("doc_id").select("text", "toxic").collect()
    ratios = toxicity.WordWeights(model.weights)
    worst = sorted({w for r in known if r.toxic for w in r.text.split()}, key=lambda w: -ratios[w])[:40]
    clean = [r.text.split()[:200] for r in known if not r.toxic and len(r.text.split()) >= 40][:60]
    rng, rows = random.Random(7), []
    for words in clean:
        for dose in range(5):
            mixed = list(words)
            for i in rng.sample(range(len(words)), dose * len(words) // 40):
                mixed[i] = rng.choice(worst)
            rows.append((dose, " ".join(mixed)))
    got = toxicity.severity(spark.createDataFrame(rows, "dose int, text string"), model)
    means = [r[1] for r in got.groupBy("dose").agg(F.avg("expected_severity")).orderBy("dose").collect()]
    assert means == sorted(means) and means[0] < 0.3 and means[-1] > means[0] + 1, means
