"""Mixing the sources of a corpus to target weights.

Every source should give its weight's part of the mix.  A small source can't
give more than a few repeats of itself, so its target is clamped there and the
others take over the excess by their weights, until no target is above its
source's limit.  A source then gives all its documents as often as its target
allows, and for what is left some documents once more: those that come first in
a seeded random order, the last of them in part, so that each target is met to
the word.

Everything is column expressions.  The random order of a source is cut into
slots whose sizes are summed first; only documents of the one slot in which a
target ends are put in order, so a source may hold any share of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.storage import stored

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
#: Parts of a source's random order whose sizes are summed.
SLOTS = 4096


def n_words(text: Column) -> Column:
    """Number of runs without space or control characters 9 to 13; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, weight`` for each row of ``sources``: the weights in turn, by code point order, null last.

    One task numbers the sources, of which it sees one short row each.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.element_at(turn, (place % len(weights) + 1).cast("int")).alias("weight"))


def fill_targets(sources: DataFrame, total: float, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: shares of ``total`` by weight, clamped at ``max_epochs`` sizes.

    Each turn clamps the sources whose share is above their limit and deals what
    they can't give to the rest.  If all are clamped, the mix is smaller than ``total``.
    """
    limit = F.col("source_size") * float(max_epochs)
    clamped, n_clamped = F.lit(False), -1
    while True:
        found = sources.agg(F.count_if(clamped).alias("n"), F.sum(F.when(clamped, limit)).alias("given"),
                            F.sum(F.when(~clamped, F.col("weight"))).alias("weights")).first()
        per_weight = (total - (found["given"] or 0.0)) / found["weights"] if found["weights"] else 0.0
        share = F.col("weight") * per_weight
        if found["n"] == n_clamped:
            return sources.withColumn("target", F.when(clamped, limit).otherwise(share))
        clamped, n_clamped = clamped | (share > limit), found["n"]


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, part: float = 1.0, max_epochs: int = MAX_EPOCHS,
                seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source``
    and ``weight``, and by default the weights 1, 2 and 3 repeat over the sources.
    ``part`` is the size of the mix, as a part of all words.  Null sources form a
    source of their own; one without a weight gives nothing.  ``taken`` is
    ``repeats`` whole documents and the first ``further`` words once more.  Equal
    rows are documents of their own, a document without words gives none, and an
    empty table gives no rows.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    sizes = stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), order.alias("place"))
                   .withColumn("slot", F.pmod("place", F.lit(SLOTS))))
    slots = stored(sizes.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")))
    totals = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    weights = repeating_weights(totals) if weights is None else weights
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sources = stored(totals.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
                     .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")))
    total = part * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    repeats = F.coalesce(F.floor(F.try_divide("target", F.col("source_size").cast("double"))), F.lit(0))
    plan = (fill_targets(sources, total, max_epochs).withColumn("repeats", repeats)
            .withColumn("rest", F.round("target").cast("long") - F.col("repeats") * F.col("source_size")))
    # The slot in which the rest of a source's target ends, and the words in the slots before it.
    so_far = F.sum("slot_size").over(Window.partitionBy("source").orderBy("slot"))
    ends = (slots.select(F.col("source").alias("_source"), "slot", "slot_size", so_far.alias("so_far"))
            .join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("so_far") >= F.col("rest")) & (F.col("so_far") - F.col("slot_size") < F.col("rest")))
            .select("_source", F.col("slot").alias("last_slot"), (F.col("rest") - F.col("so_far") + F.col("slot_size")).alias("in_last")))
    plan = stored(plan.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select(F.col("source").alias("_source"), "source_size", "target", "repeats",
                          F.coalesce("last_slot", F.lit(-1)).alias("last_slot"), "in_last"))
    planned = sizes.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = planned.where("slot != last_slot").withColumn("further", F.when(F.col("slot") < F.col("last_slot"), F.col("size")).otherwise(F.lit(0)))
    in_order = Window.partitionBy("source").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("in_last") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    last = planned.where("slot = last_slot").withColumn("further", F.greatest(F.lit(0), F.least("size", left)))
    return whole.unionByName(last).select("doc_id", "size", "source_size", "target",
                                          (F.col("repeats") * F.col("size") + F.col("further")).alias("taken"),
                                          "source", "repeats", "further")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents, their sources weighing 1, 2 and 3 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
