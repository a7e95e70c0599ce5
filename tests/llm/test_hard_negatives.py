"""Hard negatives against a comparison of all pairs, and the score bounds against exact scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain(rows, is_anchor):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in usable:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), k, other) for k, w, other in usable if k != i)
        for p, k, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, j) for n, j, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(i, k, rank, j, -p, -n) for rank, (n, j) in enumerate(fits, 1)}
    return out


def vectors(n, spread, seed=3):
    """Made-up vectors around a few centres, with repeats, opposites, zeros and rows that take no part."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + spread * r.normal(size=12)).tolist(), int(r.integers(0, 4))) for i in range(n)]
    rows += [(n + i, rows[5][1], i % 4) for i in range(40)] + [(n + 50, [0.0] * 12, 1), (n + 51, [-x for x in rows[5][1]], 1)]
    return rows + [(n + 60, None, 1), (n + 61, rows[0][1], None), (n + 62, [None] + [1.0] * 11, 1), (n + 63, [math.inf] * 12, 1),
                   (n + 64, [math.nan] * 12, 2), (n + 65, [1.0, 2.0], 2), (n + 66, [], 2), (n + 67, [0.5] * 15, 3)]


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_hard_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(H, "BLOCK", 150)
    monkeypatch.setattr(H, "WINDOW", 16)
    rows = vectors(500, spread)
    got = [tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()]
    assert set(got) == plain(rows, lambda i: i % 10 == 0) and len(set(got)) == len(got) > 0


def test_large_numbers_are_scored_exactly(spark):
    rows = [(i, [float(2 ** 21 + i), float(3 * i)], i % 2) for i in range(60)]
    got = {tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()}
    assert got == plain(rows, lambda i: i % 10 == 0)


def test_bounds_hold_every_score_and_leave_out_far_windows():
    r = np.random.default_rng(1)
    v = np.floor(256 * np.concatenate([r.normal(size=8) + 0.05 * r.normal(size=(50, 8)) for _ in range(5)]))
    lengths = np.linalg.norm(v, axis=1)
    angles = H.angles_between(v, lengths, v[::50] / lengths[::50, None])
    scores, passed = v @ v.T, 0
    for first in range(0, 250, 50):
        w = slice(first, first + 50)
        low, high = H.score_bounds(angles, lengths, angles[w].min(axis=0), angles[w].max(axis=0), lengths[w].min(), lengths[w].max())
        assert (scores[:, w] >= low[:, None]).all() and (scores[:, w] <= high[:, None]).all()
        passed += (high < scores[np.arange(250), np.arange(250)] * 0.8).sum()
    assert passed > 500


def test_no_vectors_or_anchors_and_clashing_columns(spark):
    df = spark.createDataFrame([(*r, 1, "x") for r in vectors(30, 1.0)], SCHEMA + ", rank int, vector string")
    assert H.hard_negatives(df, F.col("vec_id") % 10 == 0).count() > 0
    assert H.hard_negatives(df, F.lit(False)).count() == 0
    assert H.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
