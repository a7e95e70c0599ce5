"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter makes one the
other.  Whatever that letter is, one half of the word is left as it was.  So
every word is looked for twice: with its first half unchanged, and with its
second half unchanged, by an FM-index that allows one error in the other half.
For the first half, words are searched from their end to their start, as an
index over the reversed words does.

Words that can share a half are brought together by a hash of that half, so an
index covers a part of the vocabulary of bounded size.  A half that very many
words share is dealt over several indexes, and words with it ask all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import Block, hash_sums, map_blocks, span_hash
from tripscope.llm.storage import stored
from tripscope.llm.word_index import WordIndex, search

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as often a form must occur as its variant.
FORM_RATIO = 10
#: Words with one half that an index holds at most, and about how many it holds of all halves of one length.
CROWD = 50_000
#: Words that are looked for together.
TOGETHER = 16_384
#: Bytes of text in which words are counted before they are sent on.
COUNTED_BYTES = 1 << 23

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: First byte of the characters U+00C0 to U+00FF, which all have two bytes.
LATIN = 0xC3


def letter_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of A-Z, a-z and U+00C0 to U+00FF; runs don't cross documents."""
    wide = block.data == LATIN
    letter = _IS_LETTER[block.data] | wide
    letter[1:] |= wide[:-1]
    edge = np.diff(letter.astype(np.int8), prepend=0, append=0)
    cuts = block.offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(letter))])
    cuts = cuts[letter[cuts] & letter[cuts - 1]]
    return (np.sort(np.concatenate([np.flatnonzero(edge == 1), cuts])), np.sort(np.concatenate([np.flatnonzero(edge == -1), cuts])))


def as_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Spans of UTF-8 bytes as an Arrow array of texts."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.string())


def _count_words(block: Block) -> dict:
    starts, ends = letter_runs(block)
    wide = np.concatenate([[0], np.cumsum(block.data == LATIN)])
    long = (ends - starts) - (wide[ends] - wide[starts]) >= MIN_LENGTH
    starts, ends = starts[long], ends[long]
    lower = _LOWER[block.data]
    _, first, counts = np.unique(span_hash(hash_sums(lower), starts, ends), return_index=True, return_counts=True)
    return {"word": as_strings(lower, starts[first], ends[first]), "n": counts}


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n``: runs of letters with 7 characters or more that occur twice or more in all texts; A-Z in lower case."""
    counted = map_blocks(docs, _count_words, "word string, n bigint", limit=COUNTED_BYTES)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _near_words(rows: pa.Table) -> pa.Table:
    """For each word that is looked for: how many near words the index holds, and the most frequent of them."""
    side, exact = rows["side"][0].as_py(), rows["half_length"][0].as_py()
    frame = pd.DataFrame({c: rows[c].to_numpy(zero_copy_only=False) for c in ("word", "n", "held")}).drop_duplicates()
    held = frame[frame.held].sort_values("word", ignore_index=True)
    asked = frame[~frame.held].reset_index(drop=True)
    turn = slice(None, None, -1) if side == "first" else slice(None)
    # Each letter is one byte here, so places in the bytes are places in the word.
    index = WordIndex([w.encode("latin-1")[turn] for w in held.word])
    patterns = [w.encode("latin-1")[turn] for w in asked.word]
    out = []
    for first in range(0, len(patterns), TOGETHER):
        some = patterns[first:first + TOGETHER]
        which, word = search(index, some, exact)
        if side == "second":
            # Words that share the first half too are found on the other side.
            shared = np.array([len(p) - exact for p in some])[which]
            same = np.ones(len(which), bool)
            heads = np.frombuffer(b"".join(p.ljust(2 * exact + 1, b"\0") for p in some), np.uint8).reshape(len(some), -1)
            for k in range(int(shared.max(initial=0))):
                same &= (k >= shared) | (index.text[np.minimum(index.starts[word] + k, len(index.text) - 1)] == heads[which, k])
            which, word = which[~same], word[~same]
        n = held.n.to_numpy()[word]
        order = np.lexsort((word, -n, which))
        found, at, counts = np.unique(which[order], return_index=True, return_counts=True)
        best = order[at]
        out.append(pa.table({"word": pa.array(asked.word.to_numpy()[found + first], pa.string()), "n_near": counts,
                             "form": pa.array(held.word.to_numpy()[word[best]], pa.string()), "form_n": n[best]}))
    return pa.concat_tables(out) if out else pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                                                      "form": pa.array([], pa.string()), "form_n": pa.array([], pa.int64())})


def _halves(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The halves by which words are held and those by which they are looked for: ``side, half_length, half, word, n``."""
    length = F.length("word")
    own = F.array(F.struct(F.lit("first").alias("side"), F.floor(length / 2).cast("int").alias("half_length")),
                  F.struct(F.lit("second").alias("side"), F.ceil(length / 2).cast("int").alias("half_length")))
    # A near word may be a letter shorter or longer, and then its half may be too.
    near = F.array_distinct(F.flatten(F.array(*[F.array(
        F.struct(F.lit("first").alias("side"), F.floor((length + d) / 2).cast("int").alias("half_length")),
        F.struct(F.lit("second").alias("side"), F.ceil((length + d) / 2).cast("int").alias("half_length"))) for d in (-1, 0, 1)])))
    half = F.when(F.col("side") == "first", F.substring("word", F.lit(1), F.col("half_length"))).otherwise(F.right("word", F.col("half_length")))
    return tuple(words.select("word", "n", F.inline(sides)).withColumn("half", half) for sides in (near, own))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for the words that have a near one; ``form`` is the most frequent near word."""
    parts = max(1, words.count() // CROWD)
    held, asked = _halves(words)
    key = ["side", "half_length", "half"]
    # Few halves are crowded: each takes up CROWD of the rows.
    crowded = held.groupBy(*key).count().where(F.col("count") > CROWD).select(*key, F.ceil(F.col("count") / CROWD).cast("int").alias("pieces"))
    crowded = stored(crowded)
    pieces = F.coalesce("pieces", F.lit(1))
    held = held.join(crowded, key, "left").withColumn("piece", F.pmod(F.xxhash64("word"), pieces).cast("int"))
    asked = asked.join(crowded, key, "left").withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    both = held.withColumn("held", F.lit(True)).unionByName(asked.withColumn("held", F.lit(False)))
    part = F.pmod(F.xxhash64("half", "piece"), F.lit(parts))
    found = both.select("side", "half_length", part.alias("part"), "word", "n", "held").groupBy("side", "half_length", "part").applyInArrow(
        _near_words, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("rarity"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.rarity")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word that has a form: the last one on the way from form to form.

    Each turn doubles the steps taken.  A form is at least ten times as frequent
    as its word, so ways are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the vocabulary with its number of occurrences and near words, its form and its root.

    ``form`` is the most frequent near word, the smallest of equally frequent
    ones, if it occurs ten times as often as the word; else null.  ``root`` is
    reached by following forms to the last.  Null and empty texts have no words;
    repeated rows count as often as they occur; an empty table gives no rows.
    """
    words = stored(vocabulary(docs))
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
                               F.when(is_form, F.col("form_n")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_by_value(__name__)
