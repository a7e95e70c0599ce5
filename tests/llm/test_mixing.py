"""Mixing sources against a plain water-filling in Python."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripscope.llm.mixing import fill_targets, mix_sources

SCHEMA = "doc_id bigint, source string, text string"


def plain_targets(sizes, weights, total, most=3):
    """Deal ``total`` by weight, again and again, clamping one round's overfull sources."""
    clamped = set()
    while True:
        rest = total - sum(most * sizes[s] for s in clamped)
        open_weight = sum(weights[s] for s in sizes if s not in clamped)
        share = {s: most * sizes[s] if s in clamped else rest * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in clamped and share[s] > most * sizes[s]}
        if not over:
            return share
        clamped |= over


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=9))
def test_targets_equal_plain_water_filling(spark, rows):
    sizes, weights = ({i: r[k] for i, r in enumerate(rows)} for k in (0, 1))
    df = spark.createDataFrame([(i, s, float(w)) for i, (s, w) in enumerate(rows)], "source int, source_size long, weight double")
    got = {r.source: r.target for r in fill_targets(df, float(sum(sizes.values()))).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights, sum(sizes.values())))


def texts():
    """Made-up documents: one hot source, a tiny one, a null one, empty, null and long texts, and equal rows."""
    rows = [(i, "hot", "word " * (i % 50)) for i in range(400)]
    rows += [(500 + i, "tiny", "a\tb\n c\x0bd") for i in range(3)] + [(600, None, "x" * 5000), (601, None, None), (602, "Z", ""), (603, "Z", " \n")]
    return rows + [(700, "long", "many words " * 30_000), (701, "long", "ü é"), (702, "twice", "one two three"), (702, "twice", "one two three")]


def test_every_source_meets_its_target(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1, "other") for r in rows], SCHEMA + ", size int, target string")
    got = mix_sources(docs).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, words(t)) for i, _, t in rows)
    sizes = {s: sum(words(t) for _, source, t in rows if source == s) for s in {r[1] for r in rows}}
    ordered = sorted((s for s in sizes if s is not None)) + [None]
    targets = plain_targets(sizes, {s: 1 + k % 3 for k, s in enumerate(ordered)}, sum(sizes.values()))
    for source in sizes:
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]} and mine[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in mine) - targets[source]) <= 0.5
        assert all(0 <= r.taken <= 3 * r.size for r in mine) and len({r.repeats for r in mine}) == 1
        assert sum(0 < r.further < r.size for r in mine) <= 1
    assert sorted(mix_sources(docs.repartition(7)).collect(), key=str) == sorted(got, key=str)


def test_other_weights_a_smaller_mix_and_no_documents(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * 10) for i in range(100)], SCHEMA)
    weights = spark.createDataFrame([("a", 3.0)], "source string, weight double")
    taken = {s: sum(r.taken for r in mix_sources(docs, weights, part=0.5).collect() if r.source == s) for s in "ab"}
    assert taken == {"a": 500, "b": 0}
    assert mix_sources(docs.limit(0)).count() == 0
