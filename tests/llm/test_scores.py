"""Classifiers, rules, fingerprints and licence notices."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm import fingerprints, licences, quality_classifier, quality_rules, toxicity


@pytest.fixture(scope="module")
def tables(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    return read("documents"), read("labels")


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_quality_is_learned(tables):
    docs, labels = tables
    learn = F.col("doc_id") % 3 != 0
    scores = quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, labels, learn))
    rows = scores.join(labels, "doc_id").where(~learn & F.col("quality").isNotNull()).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.9


def test_toxicity_is_learned_and_disguises_restored(spark):
    # Made-up texts: an insult marks the toxic ones.
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choice(["the", "other", "day", "tide", "old", "idle", "dot", "riot"]) for _ in range(20))
    texts = [plain() + (" idiot " if k % 2 else " ") + plain() for k in range(200)] + ["what an 1d10t", "an idioooot", "an i d i o t", "a fine day", "", None]
    docs = frame(spark, texts)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels, F.lit(True))).collect()}
    assert all((scores[k] >= 0.5) == (k % 2 == 1) for k in range(200))
    assert min(scores[k] for k in (200, 201, 202)) >= 0.5 > max(scores[k] for k in (203, 204, 205))


def test_spaced_out_words_are_parted(spark):
    # Made-up texts: an insult marks the toxic ones, and is then spelled out beside other words.
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choice(["the", "other", "day", "tide", "old", "a", "dot", "riot"]) for _ in range(20))
    spell = lambda text: " ".join(text.replace(" ", ""))
    texts = [plain() + (" a idiot " if k % 2 else " ") + plain() for k in range(200)]
    hidden = ["what a i d i o t", spell("the other day the old idiot"), spell("the other day the old tide the other day a idiot the other day the old riot"),
              "what an idi" + "o" * 60 + "t"]
    docs = frame(spark, texts + hidden + [spell("the other day the old tide")])
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels, F.lit(True))).collect()}
    assert [scores[200 + k] > 0.5 for k in range(5)] == [True] * 4 + [False]


def test_text_statistics(spark):
    texts = ["a b\n\na b\na  b", "one two three four five six one two three four five", "é# <|> $\t1", "", None, "x y x y x y x y"]
    for r in quality_rules.text_statistics(frame(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = text.split()
        times = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + i for k in range(len(words) - 4) if times[tuple(words[k:k + 5])] > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_certified_sets():
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    good, bad = np.zeros(201, int), np.zeros(201, int)
    good[0], good[5], bad[100] = 5000, 3, 200
    steps = quality_rules.proposed_cutoffs(good, bad, 0.01)
    assert steps[0] == 5 and steps[-1] == 0 and steps == sorted(steps, reverse=True)
    assert quality_rules.last_certified([0, 3, 9, 60], 5000, 0.01, 0.05) == 2
    assert quality_rules.last_certified([0], 50, 0.01, 0.05) is None  # 50 good documents can't certify a risk of 1 %


def test_all_measures_together_keep_to_the_risk(spark):
    # Made-up counts: in each of four measures 0.8 % of the good texts stand out, never the same ones, and a fifth of the bad.
    risk = 0.01
    stands_out = lambda k: F.when(F.rand(k) < F.when(F.col("doc_id") % 5 == 0, 0.2).otherwise(0.008), (F.rand(k + 9) * 40).cast("long") + 10).otherwise(0)
    docs = spark.range(60000).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.when(F.col("doc_id") % 2 == 0, 50).otherwise(500).alias("n_words"), F.lit(100).alias("word_chars"), F.lit(100).alias("n_lines"),
        F.lit(0).alias("n_repeat_words"), *[stands_out(k).alias(c) for k, c in enumerate(("n_symbols", "n_dup_lines", "n_capitals", "n_marks"))]).cache()
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    cutoffs = quality_rules.calibrate(docs.where("doc_id < 40000"), labels, risk)
    rows = (quality_rules.apply_rules(docs.where("doc_id >= 40000"), cutoffs).join(labels, "doc_id")
            .groupBy("stratum", "quality").agg(F.avg((~F.col("kept")).cast("int")).alias("rejected")).collect())
    docs.unpersist()
    assert len(rows) == 4 and cutoffs.keys() == {0, 1}
    assert all(r.rejected <= 1.3 * risk if r.quality else r.rejected > 10 * risk for r in rows)


def test_fingerprints(spark):
    rng = random.Random(5)
    base = [str(rng.randint(0, 10 ** 6)) for _ in range(600)]
    texts = [" ".join(base), " ".join(base), " ".join(base[:400] + base[:200]), None, "", "a b c"]
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1 and rows[3].near_next == 1
    weights = lambda t: Counter(tuple(w[k:k + 5]) for w in [t.split()] for k in range(len(w) - 4))
    a, b = weights(texts[1]), weights(texts[2])
    assert rows[1].near_next == pytest.approx(sum((a & b).values()) / sum((a | b).values()), abs=0.15)


def test_licences(spark):
    texts = ["Some text. Released under the MIT license.", "licensed under the Apache  License, version 2.0\nmore", "under the old licence of the king", None, ""]
    got = {(r.doc_id, r.licence) for r in licences.licence_notices(frame(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "Apache-2.0")}


def test_wrapped_and_full_licences(spark):
    known = {}
    for licence, text in licences.licence_texts():
        known.setdefault(licence, []).append(text)
    # Made-up source files and prose around real licence texts.
    texts, want = ["nothing of the kind"], set()
    for licence, own in known.items():
        for text in own:
            for shown in ("/*\n" + "".join(f" * {line}\n" for line in text.splitlines()) + " */\nint main() {}", "Some words before. " + " ".join(text.split()) + " And after."):
                want.add((len(texts), licence, 1))
                texts.append(shown)
    want.add((len(texts), "MIT", 2))
    texts.append("Released under the\nMIT License. One part differs.\nReleased under the MIT License.")
    got = {(r.doc_id, r.licence, r.n_notices) for r in licences.licence_notices(frame(spark, texts)).collect()}
    assert got == want
