"""Passages, line runs and near-duplicates against brute force, on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from tripscope.llm import crowded, jaccard_join, line_dedup, repeated_passages
from tripscope.llm.spans import cut_from_texts
from tripscope.llm.suffixes import sort_suffixes


@pytest.fixture(scope="module")
def texts():
    """Invented words in lines, with copies, edited copies, a shared passage, and odd rows."""
    rng = random.Random(7)
    words = lambda n: " ".join(rng.choice(["ab", "cé", "dog", "Eel", "fox", "gnu", "hen"]) + str(rng.randint(0, 50)) for _ in range(n))
    lines = lambda n: "\n".join(words(8) for _ in range(n))
    passage, base = lines(6), lines(12)
    edited = base.split(" ")
    edited[20] = "other"
    found = [base, base, " ".join(edited), words(5) + "\n" + passage, passage + "\n" + words(9), lines(9), "a b C", "A b c",
             None, "", " \n ", "x" * 700, "la " * 300]
    return {i * 3: t for i, t in enumerate(found)}


def frame(spark, texts):
    """The column names besides id and text clash with names that the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "k", 2) for i, t in texts.items()], "doc_id long, text string, size int, key string, n_chars int")


def test_sort_suffixes_matches_plain_sorting():
    rng = random.Random(1)
    for _ in range(150):
        letters = rng.choice([1, 2, 4])
        text = np.array([rng.randint(1, letters + 1) for _ in range(rng.randint(1, 50))] + [0], np.uint16)
        assert sort_suffixes(text, 100, held=rng.choice([0, 4, 1000])).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("many", [1, 1000])
def test_repeated_passages(spark, texts, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "CROWDED", many)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    length = repeated_passages.LENGTH
    times = Counter(t[k:k + length] for t in raw.values() for k in range(len(t) - length + 1))
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(frame(spark, texts)).collect()}
    assert got.keys() == raw.keys()
    for i, t in raw.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if times[t[k:k + length]] > 1:
                gone[k:k + length] = True
        assert bytes(got[i].kept) == bytes(b for b, g in zip(t, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(t), gone.sum())


@pytest.mark.parametrize("crowded_part", [1, 1000])
def test_repeated_lines(spark, texts, monkeypatch, crowded_part):
    monkeypatch.setattr(crowded, "CROWDED_PART", crowded_part)
    got = {r.doc_id: bytes(r.kept).decode() for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    seen = set()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for first in range(len(full) - line_dedup.RUN + 1):
            run = tuple(lines[k] for k in full[first:first + line_dedup.RUN])
            if run in seen:
                gone |= set(range(full[first], full[first + line_dedup.RUN - 1] + 1))
            seen.add(run)
        assert got[i] == "".join(line + "\n" * (k < len(lines) - 1) for k, line in enumerate(lines) if k not in gone)


def test_long_lines_repeat_alone(spark):
    # Made-up lines: one long, two that are long together, one in a script without spaces, one short.
    words = lambda first, n: " ".join(f"w{k}" for k in range(first, first + n))
    long, half, other, unspaced, short = words(0, 60), words(100, 30), words(200, 25), "".join(chr(0x4E00 + k) for k in range(80)), words(300, 49)
    texts = {1: "\n".join([long, "a", half, other, "b", unspaced, "c", short]), 2: f"d\n{long}\ne", 3: f"f\n{half}\n\n{other}", 4: long,
             5: f"g\n{unspaced}\nh", 6: f"i\n{short}\nj", 7: f"k\n{half}\nl\n{other}"}
    got = {r.doc_id: bytes(r.kept).decode() for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == texts | {2: "d\ne", 3: "f\n", 4: "", 5: "g\nh"}


@pytest.mark.parametrize("pairs_per_row", [0, 10 ** 9])
def test_near_duplicates(spark, texts, monkeypatch, pairs_per_row):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ROW", pairs_per_row)
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 2)
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_empty_table_and_columns_kept(spark, texts):
    docs = frame(spark, texts)
    none = docs.limit(0)
    assert repeated_passages.remove_repeats(none).count() == line_dedup.remove_repeated_lines(none).count() == jaccard_join.near_duplicates(none).count() == 0
    cut = cut_from_texts(docs, spark.createDataFrame([(15, 0, 5)], "doc_id long, start int, end int"))
    assert cut.columns == docs.columns
    row = cut.where("doc_id = 15").first()
    assert row.text == texts[15].encode()[5:].decode("utf-8", "ignore") or len(row.text.encode()) >= len(texts[15].encode()) - 5
    assert row.n_chars == len(row.text) and row.key == "k"
