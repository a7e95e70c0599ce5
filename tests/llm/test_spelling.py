"""Spelling variants against a brute-force comparison of all words."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tripscope.llm import spelling
from tripscope.llm.spelling import spelling_variants
from tripscope.llm.word_index import WordIndex, search


def edits(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
            | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    alphabet = sorted({c for w in words for c in w})
    near = {w: edits(w, alphabet) & words.keys() for w in words}
    forms = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * words[w] else None
    out = {}
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, words[w], len(near[w]), words.get(forms[w]))
    return out


def found(spark, texts, schema="doc_id bigint, text string"):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], schema)
    rows = spelling_variants(docs).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


@settings(deadline=None, max_examples=150)
@given(st.sets(st.text("ab", min_size=3, max_size=9), min_size=1, max_size=60), st.integers(2, 4))
def test_search_finds_each_word_with_an_equal_end_and_one_edit_before_it(words, exact):
    words = sorted(words)
    patterns = [w for w in words if len(w) >= exact]
    which, word = search(WordIndex([w.encode() for w in words]), [p.encode() for p in patterns], exact)
    got = list(zip(which.tolist(), word.tolist()))
    want = {(i, k) for i, p in enumerate(patterns) for k, w in enumerate(words)
            if w.endswith(p[-exact:]) and w[:-exact] in edits(p[:-exact], "ab")}
    assert set(got) == want and len(got) == len(want)


def made_up_texts():
    """Chains of ever rarer variants, ties, mixed case, accents, and runs next to other characters."""
    texts = ["informations " * 2000, "information " * 200 + "Informatiom " * 20 + "infformatiom " * 2, "imformationé x" * 3,
             "caféteria-CAFÉTERIA cafeteria" * 5, "ÀÈÌÒÙ×÷ " * 2, "aaaaaaa aaaaaaaa aaaaaaaaa aaaaaab " * 2,
             "bananaœbanana banana1banana " * 4, None, "", "short", "single-occurrence", "中文informations中 " * 3]
    return texts + ["letters lettres letterz lettert " * 2, "letterx " * 20, "lettery " * 20]


def test_variants_equal_brute_force(spark):
    texts = made_up_texts()
    assert found(spark, texts) == plain_variants(texts)


def test_halves_that_many_words_share_are_dealt_over_indexes(spark, monkeypatch):
    # Made-up words of which a third start alike and a third end alike.
    words = [f"common{a}{b}" for a in "abcdefgh" for b in "abcdefgh"] + [f"{a}{b}ending" for a in "abcdefgh" for b in "abcdefgh"]
    texts = [" ".join(words), " ".join(words), "commonab " * 40, "very" * 3000 + " " + "very" * 3000]
    want = plain_variants(texts[:3])
    monkeypatch.setattr(spelling, "CROWD", 10)
    got = found(spark, texts)
    assert got.pop("very" * 3000) == (None, "very" * 3000, 2, 0, None) and got == want


def test_no_documents_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "variant variant", "x", 3)], "doc_id bigint, text string, word string, n int")
    assert [tuple(r) for r in spelling_variants(docs).collect()] == [("variant", None, "variant", 2, 0, None)]
    assert spelling_variants(docs.limit(0)).count() == 0
