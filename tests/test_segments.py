"""The segment search against a brute-force one, with a planted segment and with random flags."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tripscope.operators.segments import log_chance, overrepresented_segments

COLUMNS = ("hour", "zone", "seats")


def trips(spark, n, planted):
    """Made-up trips with random flags, and many more of them in zone 3 at 7 o'clock if ``planted``."""
    r = np.random.default_rng(5)
    rows = []
    for _ in range(n):
        hour, zone, seats = int(r.integers(6, 9)), int(r.integers(0, 5)), [None, 1, 2][r.integers(0, 3)]
        rate = 0.6 if planted and (hour, zone) == (7, 3) else 0.05
        rows.append((hour, zone, seats, bool(r.random() < rate)))
    return rows, spark.createDataFrame(rows, "hour int, zone int, seats bigint, flag boolean")


def exact_tail(rows, flags, n, k):
    return sum(Fraction(math.comb(flags, i) * math.comb(rows - flags, n - i), math.comb(rows, n)) for i in range(k, min(n, flags) + 1))


def brute_force(rows, min_trips):
    flags = sum(r[3] for r in rows)
    found = {}
    for n in (1, 2, 3):
        for cols in combinations(range(3), n):
            for values in {tuple(r[c] for c in cols) for r in rows}:
                inside = [r for r in rows if tuple(r[c] for c in cols) == values]
                if len(inside) >= min_trips:
                    found[tuple(zip(cols, values))] = (len(inside), sum(r[3] for r in inside))
    out = {}
    for segment, (n, k) in found.items():
        chance = exact_tail(len(rows), flags, n, k) * len(found)
        parts = [found[p] for size in range(1, len(segment)) for p in combinations(segment, size)]
        if chance < Fraction(5, 100) and not any(Fraction(b, a) >= Fraction(k, n) for a, b in parts):
            name = " & ".join(f"{COLUMNS[c]}={'NULL' if v is None else v}" for c, v in segment)
            out[name] = (len(segment), n, k, k / n / (flags / len(rows)), -math.log10(chance))
    return out


@pytest.mark.parametrize("planted", [True, False])
def test_search_equals_brute_force(spark, planted):
    rows, df = trips(spark, 1500, planted)
    got = {r.segment: tuple(r)[1:] for r in overrepresented_segments(df, "flag", COLUMNS, min_trips=40).collect()}
    want = brute_force(rows, 40)
    assert got.keys() == want.keys() and ("hour=7 & zone=3" in got) == planted and (planted or not got)
    for name in got:
        assert got[name] == pytest.approx(want[name], rel=1e-9)


def test_tail_of_the_chance():
    n, k = np.array([50, 400, 60]), np.array([9, 30, 20])
    want = [float(exact_tail(1000, 20, 50, 9)), 0, float(exact_tail(1000, 20, 60, 20))]
    assert np.exp(log_chance(1000, 20, n[[0, 2]], k[[0, 2]])) == pytest.approx([want[0], want[2]], rel=1e-9)


def test_without_rows_or_flags_nothing_is_found(spark):
    df = trips(spark, 200, False)[1]
    assert overrepresented_segments(df.where("hour > 100"), "flag", COLUMNS).count() == 0
    assert overrepresented_segments(df.where("NOT flag"), "flag", COLUMNS).count() == 0
