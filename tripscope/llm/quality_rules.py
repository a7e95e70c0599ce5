"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Fixed base rules reject texts that are very short or mostly repeat
themselves.  Further measures (symbols, repeated lines, capitals, marks) get a
cutoff each, chosen on labelled documents.  One half of these proposes, for each
stratum, a sequence of ever stricter sets of cutoffs.  The other half certifies
them: a set holds while an exact binomial test shows that all its cutoffs
together reject at most ``risk`` of the stratum's good documents.  The strata
share one error probability (Bonferroni); the fixed order of the sets needs no
further correction, since testing ends at the first that fails.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import Block, map_blocks, mix, per_document, repeated, shingles, span_hash
from tripscope.llm.storage import stored

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
MARKS = np.isin(np.arange(256), list(b"!?"))
#: Share of the words in repeated windows, in percent, beyond which a text fails.
MAX_REPEATED = 20
MIN_WORDS = 10
WINDOW = 5
#: The calibrated measures; each is a share between 0 and 1.
MEASURES = ("symbol_share", "line_share", "capital_share", "mark_share", "repeat_share")
#: Cutoffs are tried at these many equal steps between 1 and 0.
STEPS = 200
#: Sets of cutoffs that are tried in each stratum, from the loosest to the strictest.
SETS = 20
#: A cutoff must reject this many times as large a share of the bad documents as of the good ones.
LEAST_GAIN = 10
#: Documents below and from this many words form the two strata.
LONG_FROM = 100

STATISTICS_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "n_lines long, n_capitals long, n_marks long")


def _statistics(block: Block) -> dict:
    data, offsets = block.data, block.offsets
    docs = np.arange(block.n_docs)
    sums = block.prefix_hash()
    starts, ends, before = block.words()
    word_doc = np.repeat(docs, np.diff(before))
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends[ends < len(data)]] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8)
    # Where words of neighbouring documents touch, one ends where the next starts.
    symbols = SYMBOLS[data]
    salt = mix(np.arange(1, block.n_docs + 1, dtype=np.uint64))

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate([line_starts[1:], [len(data)]]) if len(line_starts) else line_starts
    line_ends = line_ends - np.isin(line_ends - 1, breaks, assume_unique=True)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_doc = block.doc_of(line_starts)
    again = repeated(span_hash(sums, line_starts, line_ends) ^ salt[line_doc])

    in_repeat = np.zeros(len(starts) + 1, np.int64)
    windows = shingles(span_hash(sums, starts, ends), WINDOW)
    if len(windows):
        at = np.flatnonzero(word_doc[:len(windows)] == word_doc[WINDOW - 1:])
        keys = windows[at] ^ salt[word_doc[at]]
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        twice = at[counts[inverse] > 1]
        in_repeat[twice] += 1
        np.subtract.at(in_repeat, twice + WINDOW, 1)
    in_repeat = np.cumsum(in_repeat)[:len(starts)] > 0
    return {
        "doc_id": block.column("doc_id"),
        "n_words": np.diff(before),
        "word_chars": per_document((in_word > 0) & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_document(symbols, offsets),
        "n_dup_lines": np.bincount(line_doc[again], minlength=block.n_docs),
        "n_repeat_words": per_document(in_repeat, before),
        "n_lines": np.bincount(line_doc, minlength=block.n_docs),
        "n_capitals": per_document(CAPITALS[data], offsets),
        "n_marks": per_document(MARKS[data], offsets),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document that the rules are made of; a null text counts as empty.

    Words are runs of bytes other than space and the control characters 9 to
    13.  ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in five-word windows found twice or more.
    """
    return map_blocks(docs, _statistics, STATISTICS_SCHEMA)


def _share(part: str, whole: str) -> F.Column:
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0)))


def _measured(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        "stratum": (F.col("n_words") >= LONG_FROM).cast("int"),
        "symbol_share": _share("n_symbols", "word_chars"), "line_share": _share("n_dup_lines", "n_lines"),
        "capital_share": _share("n_capitals", "word_chars"), "mark_share": _share("n_marks", "word_chars"),
        "repeat_share": _share("n_repeat_words", "n_words")})


def binomial_tail(successes: int, trials: int, rate: float) -> float:
    """Probability of at most ``successes`` in ``trials`` draws with success probability ``rate``."""
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * math.log(rate)
            + (trials - k) * math.log1p(-rate) for k in range(successes + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def proposed_cutoffs(good: np.ndarray, bad: np.ndarray, risk: float) -> list[int]:
    """For each set the step beyond which a measure rejects, never looser than in the set before.

    ``good`` and ``bad`` say how many documents lie in each of the STEPS + 1
    steps.  The strictest set may reject about ``risk`` of the good ones by this
    measure alone.
    """
    beyond = lambda counts: (counts.sum() - np.cumsum(counts)) / max(1, counts.sum())
    wrong, right = beyond(good), beyond(bad)
    useful = (right > 0) & (right >= LEAST_GAIN * wrong)
    return [int(np.append(np.flatnonzero(useful & (wrong <= risk * k / (SETS - 1))), STEPS)[0]) for k in range(SETS)]


def last_certified(wrong: list[int], total: int, risk: float, error: float) -> int | None:
    """The last set, in order, shown to reject at most ``risk`` of ``total`` good documents; None if the first isn't."""
    last = None
    for k, rejected in enumerate(wrong):
        if not total or rejected > risk * total or binomial_tail(rejected, total, risk) > error:
            break
        last = k
    return last


def _step(measure: str) -> F.Column:
    return F.ceil(F.col(measure) * STEPS).cast("int")


def _beyond(cutoffs: dict[str, int]) -> F.Column:
    """Whether a document lies beyond any of the cutoffs."""
    rejected = F.lit(False)
    for measure, step in cutoffs.items():
        if step < STEPS:
            rejected = rejected | (_step(measure) > step)
    return rejected


def calibrate(statistics: DataFrame, labels: DataFrame, risk: float = 0.005, error: float = 0.05) -> dict[int, dict[str, int]]:
    """For each stratum the certified cutoff step of each measure; only counts reach the driver.

    All labelled documents that pass the base rules take part.  A stratum with
    too few good ones to certify anything gets no cutoffs.
    """
    marked = (_measured(statistics).where(~F.col("base_failed"))
              .join(labels.select("doc_id", "quality").where("quality is not null"), "doc_id")
              .select("stratum", "quality", *MEASURES, (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("proposes")))
    steps = F.array(*[F.struct(F.lit(m).alias("measure"), _step(m).alias("step")) for m in MEASURES])
    counts: dict[tuple[int, str], np.ndarray] = {}
    for r in marked.where("proposes").select("stratum", "quality", F.inline(steps)).groupBy("stratum", "quality", "measure", "step").count().collect():
        counts.setdefault((r.stratum, r.measure), np.zeros((2, STEPS + 1), np.int64))[int(r.quality == 1), r.step] += r["count"]
    sets: dict[int, list[dict[str, int]]] = {}
    for (stratum, measure), (bad, good) in sorted(counts.items()):
        own = sets.setdefault(stratum, [{} for _ in range(SETS)])
        for cutoffs, step in zip(own, proposed_cutoffs(good, bad, risk)):
            cutoffs[measure] = step
    if not sets:
        return {}
    good = marked.where("not proposes and quality = 1")
    tests = [F.count_if((F.col("stratum") == s) & _beyond(cutoffs)).alias(f"wrong_{s}_{k}") for s, own in sets.items() for k, cutoffs in enumerate(own)]
    found = good.agg(*tests, *[F.count_if(F.col("stratum") == s).alias(f"total_{s}") for s in sets]).first()
    certified = {s: last_certified([found[f"wrong_{s}_{k}"] for k in range(SETS)], found[f"total_{s}"], risk, error / len(sets)) for s in sets}
    return {s: sets[s][k] for s, k in certified.items() if k is not None}


def apply_rules(statistics: DataFrame, cutoffs: dict[int, dict[str, int]]) -> DataFrame:
    """Adds ``base_failed`` and ``kept``, which is false beyond any cutoff of the document's stratum."""
    rejected = F.lit(False)
    for stratum, own in cutoffs.items():
        rejected = rejected | ((F.col("stratum") == stratum) & _beyond(own))
    return _measured(statistics).withColumn("kept", ~F.col("base_failed") & ~rejected)


def quality_verdicts(docs: DataFrame, labels: DataFrame, risk: float = 0.005) -> DataFrame:
    """One row per document with its statistics and the verdict ``kept``.

    An empty table gives no rows; an empty or null text fails the base rules;
    without labels only the base rules reject.
    """
    statistics = stored(text_statistics(docs))
    return apply_rules(statistics, calibrate(statistics, labels, risk)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with cutoffs certified on the labelled ones."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


ship_by_value(__name__)
