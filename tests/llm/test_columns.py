"""Columns of the near-duplicate join: linked sets always meet in one, sets with a common phrase hardly ever."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripscope.llm.jaccard_join import _only_shared, document_columns, needed_columns, possible_differences


def columns(sets, frequent=()):
    """The needed columns of each set of n-grams."""
    grams = np.concatenate([np.sort(s) for s in sets]).astype(np.uint64)
    before = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    found, doc = needed_columns(grams, before, np.array(frequent, np.uint64))
    return [set(found[doc == i].tolist()) for i in range(len(sets))]


def linked_pair(r, size):
    """Two sets with a similarity as little above 0.8 as their sizes allow."""
    other = int(r.integers(-(-size * 4 // 5), size * 5 // 4 + 1))
    overlap = -(-80 * (size + other) // 180)
    pool = r.permutation(np.unique(r.integers(1, 1 << 62, 3 * size + 10)))[:size + other - overlap]
    return pool[:size], pool[size - overlap:]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.integers(1, 400))
def test_linked_sets_share_a_column(seed, size):
    r = np.random.default_rng(seed)
    for _ in range(20):
        pair = linked_pair(r, size)
        grams = np.sort(pair[0]).astype(np.uint64)
        often = document_columns(grams, np.array([0, len(grams)]))[0][::3]
        for frequent in ((), often):
            a, b = columns(pair, frequent)
            assert a & b


def test_a_common_phrase_rarely_makes_two_texts_meet():
    r = np.random.default_rng(2)
    phrase = r.integers(1, 1 << 62, 20)
    sets = columns([np.concatenate([phrase, r.integers(1, 1 << 62, 300)]) for _ in range(60)])
    met = sum(bool(sets[i] & sets[k]) for i in range(60) for k in range(i))
    assert met < 60 * 59 / 2 / 4


def test_the_most_frequent_columns_are_avoided_first():
    r = np.random.default_rng(3)
    grams = np.sort(r.integers(1, 1 << 62, 20)).astype(np.uint64)
    every, owner = document_columns(grams, np.array([0, len(grams)]))
    most_frequent_first = r.permutation(every[owner == 0])
    needed = possible_differences(np.array([len(grams)]))[0] + 1
    assert set(most_frequent_first[-needed:].tolist()) <= columns([grams], most_frequent_first)[0]
    assert not set(most_frequent_first[:-needed].tolist()) & columns([grams], most_frequent_first)[0]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3)), max_size=30), st.integers(1, 5))
def test_only_shared_columns_are_kept_however_rows_are_cut(rows, step):
    rows.sort()
    table = pa.table({"gram": pa.array([g for g, _ in rows], pa.int64()), "node": pa.array([n for _, n in rows], pa.int64())})
    batches = [b for i in range(0, len(rows), step) for b in table.slice(i, step).combine_chunks().to_batches()]
    got = [(r["gram"], r["node"]) for b in _only_shared(iter(batches)) for r in b.to_pylist()]
    assert got == sorted({(g, n) for g, n in rows if len({m for h, m in rows if h == g}) > 1})


def test_a_step_deletes_only_the_tables_it_stored_on_the_way(spark):
    from tripscope.llm.storage import leaves_only_result, stored

    @leaves_only_result
    def inner(df):
        return stored(df.selectExpr("id + 1 AS id")).where("id > 2")

    made = []

    @leaves_only_result
    def outer(df):
        made.extend([stored(df), inner(df)])
        return made[0].join(made[1], "id")

    before = stored(spark.range(5))
    result = outer(before)
    assert sorted(r.id for r in result.collect()) == [3, 4] and before.count() == 5
    here = lambda df: spark._jvm.java.io.File(df.inputFiles()[0].removeprefix("file:").replace("///", "/")).exists()
    assert here(result) and here(before) and not any(here(df) for df in made)
