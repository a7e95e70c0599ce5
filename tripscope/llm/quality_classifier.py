"""Supervised subword embeddings for text quality.

A document is the average of the learned vectors of its words and character
n-grams, which share a hashed table; a softmax over that average gives the
class.  Training is plain stochastic gradient descent in NumPy on a bounded
labelled sample.  Because the output is linear in the average, scoring needs
only one number per table row, so every whole text is scored in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import IS_SPACE, Block, map_blocks, per_document, span_hash
from tripscope.llm.labelled import fold, labelled_sample

#: Rows of the hashed vector table.
BUCKETS = 4096
DIMENSIONS = 16
#: Labelled documents used for training, at most, of each class.
SAMPLE_PER_CLASS = 1500
EPOCHS = 40
BATCH = 32
RATE = 0.5
#: Score from which a document is predicted to be good.
GOOD_FROM = 0.7


def _buckets(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words and for character 3- and 4-grams: table rows, and how many precede each document."""
    starts, ends, before = block.words()
    found = [((span_hash(block.prefix_hash(), starts, ends) % np.uint64(BUCKETS)).astype(np.int64), before)]
    codes = block.data.astype(np.uint32)
    space = IS_SPACE[block.data]
    for size in (3, 4):
        n = len(codes) - size + 1
        if n <= 0:
            found.append((np.zeros(0, np.int64), np.zeros(block.n_docs + 1, np.int64)))
            continue
        gram = np.zeros(n, np.uint32)
        usable = np.ones(n, bool)
        for i in range(size):
            gram = gram * np.uint32(0x01000193) + codes[i:i + n] + np.uint32(size)
            if 0 < i < size - 1:
                usable &= ~space[i:i + n]
        for cut in block.offsets[1:-1]:
            usable[max(0, cut - size + 1):cut] = False
        at = np.flatnonzero(usable)
        gram = gram[at] * np.uint32(0x9E3779B1)
        found.append(((gram >> np.uint32(20)).astype(np.int64) % BUCKETS, np.searchsorted(at, block.offsets)))
    return found


def _profiles(block: Block) -> dict:
    """Share of each table row among the features of a document, as bytes of 32-bit floats."""
    counts = np.zeros((block.n_docs, BUCKETS), np.float32)
    for rows, before in _buckets(block):
        for i in range(block.n_docs):
            counts[i] += np.bincount(rows[before[i]:before[i + 1]], minlength=BUCKETS)
    counts /= np.maximum(1, counts.sum(1, keepdims=True))
    return {"doc_id": block.column("doc_id"), "label": block.column("label"),
            "profile": [x.astype(np.float16).tobytes() for x in counts]}


@dataclass
class QualityModel:
    """Weight of each table row and a constant; their average and sum give the log-odds of a good text."""

    weights: np.ndarray
    constant: float


def train(profiles: np.ndarray, labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit vectors and softmax; classes weigh the same whatever their sizes.  One class only gives a constant 1 or 0."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0 if not len(labels) else (20.0 if labels[0] else -20.0))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output, constant = random.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    share = np.bincount(labels, minlength=2) / len(labels)
    scale = np.sqrt(BUCKETS)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = random.permutation(len(labels))
        for at in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            x, y = profiles[at].astype(np.float64) * scale, labels[at]
            mean = x @ vectors
            logits = mean @ output + constant
            logits -= logits.max(1, keepdims=True)
            slope = np.exp(logits)
            slope /= slope.sum(1, keepdims=True)
            slope[np.arange(len(y)), y] -= 1
            # Texts made of few features have long profiles; their steps are shortened so that training stays stable.
            slope *= (0.5 / share[y] / np.maximum(1, (x * x).sum(1) / 16))[:, None] / len(y)
            to_vectors = x.T @ (slope @ output.T)
            output -= rate * mean.T @ slope
            constant -= rate * slope.sum(0)
            vectors -= rate * to_vectors
    difference = output[:, 1] - output[:, 0]
    return QualityModel(scale * (vectors @ difference), float(constant[1] - constant[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, learn: F.Column) -> QualityModel:
    """Train on at most SAMPLE_PER_CLASS labelled documents of each class among those that ``learn`` admits."""
    sample = labelled_sample(docs, labels, "quality", learn, SAMPLE_PER_CLASS)
    rows = map_blocks(sample, _profiles, "doc_id long, label int, profile binary", ("doc_id", "label", "text")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return train(np.array([np.frombuffer(r.profile, np.float16) for r in rows]).reshape(len(rows), BUCKETS),
                 np.array([r.label for r in rows], np.int64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: probability that the text is good.  Empty and null texts score 0."""
    def scores(block: Block) -> dict:
        total, count = np.zeros(block.n_docs), np.zeros(block.n_docs)
        for rows, before in _buckets(block):
            total += per_document(model.weights[rows], before)
            count += np.diff(before)
        odds = np.clip(total / np.maximum(1, count) + model.constant, -30, 30)
        return {"doc_id": block.column("doc_id"), "score": np.where(count > 0, 1 / (1 + np.exp(-odds)), 0.0)}
    return map_blocks(docs, scores, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; one fold in four is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), fold(4) != 2)
    return score_quality(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                                             (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


ship_by_value(__name__)
