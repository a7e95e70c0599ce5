"""Document fingerprints by consistent weighted sampling.

A text's terms are its runs of five words, weighted by how often they occur.
Terms are dealt over the bins of the fingerprint by hash, and each bin keeps
the term that wins a draw based on gamma variables which depend on the term
alone.  Two texts keep the same draw in a bin as often as their weights agree,
so the share of equal bins estimates generalised Jaccard similarity: the sum of
the smaller weights over the sum of the larger ones.

Everything is column expressions.  Texts are shuffled once, in runs of
neighbouring ids; all grouping by document then happens where the text lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.storage import stored

BINS = 128
WORDS = 5
#: Documents with neighbouring ids are handled together, so many to a run.
RUN = 256
#: Runs of ids whose order is worked out together.
RUNS_TOGETHER = 4096


def text_words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def terms(words: Column) -> Column:
    """Hashes of every run of five words; a shorter text is one term, and one without words has none.

    ``words`` must be a plain column: an expression would be worked out anew for every term.
    """
    return F.transform(F.sequence(F.when(F.size(words) > 0, F.lit(1)), F.greatest(F.size(words) - (WORDS - 1), F.lit(1))),
                       lambda i: F.xxhash64(F.slice(words, i, WORDS)))


def _draws(name: str, seed: int) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 that depend on the term alone."""
    h = F.xxhash64(F.col(name), F.lit(seed))
    return ((h.bitwiseAND(0xFFFFFFFF) + 0.5) / 2.0 ** 32, (F.shiftrightunsigned(h, 32) + 0.5) / 2.0 ** 32)


def sample(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """``draws`` of each text from its rows of ``term`` and ``weight``: the winning draw of every bin that has a term."""
    (u1, u2), (u3, u4), (shift, _) = (_draws("term", k) for k in (1, 2, 3))
    drawn = (weighted.withColumns({"r": -F.log(u1 * u2), "c": -F.log(u3 * u4), "shift": shift})
             .withColumn("step", F.floor(F.log("weight") / F.col("r") + F.col("shift")))
             .withColumn("rank", F.log("c") - F.col("r") * (F.col("step") - F.col("shift")) - F.col("r"))
             # Rank in the upper bits, the identity of the draw in the lower 16: the least number is the winner.
             .withColumn("draw", F.shiftleft(((F.col("rank") + 100) * 2.0 ** 38).cast("long"), 16)
                         .bitwiseOR(F.xxhash64("term", "step").bitwiseAND(0xFFFF)))
             .withColumn("bin", F.pmod(F.xxhash64("term", F.lit(0)), F.lit(BINS))))
    won = drawn.groupBy(*keys, "bin").agg(F.min("draw").alias("draw"))
    return won.groupBy(*keys).agg(F.sort_array(F.collect_list(
        (F.col("bin") * 65536 + F.col("draw").bitwiseAND(0xFFFF)).cast("int"))).alias("draws"))


def fingerprint(draws: Column) -> Column:
    """The draws as text, six hexadecimal digits for each bin in use."""
    return F.array_join(F.transform(draws, lambda d: F.lpad(F.hex(d), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal draws among the bins that either text uses; 1 for two texts without words."""
    used = F.size(F.array_union(F.transform(a, lambda d: F.shiftright(d, 16)), F.transform(b, lambda d: F.shiftright(d, 16))))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def _run_borders(docs: DataFrame) -> DataFrame:
    """``run, doc_id``: for each run of ids, the first document after it; the very first one after the last run."""
    firsts = stored(docs.groupBy(F.floor(F.col("doc_id") / RUN).alias("run")).agg(F.min("doc_id").alias("first"))
                    .withColumn("batch", F.floor(F.col("run") / RUNS_TOGETHER)))
    batches = firsts.groupBy("batch").agg(F.min("first").alias("first"))
    ordered = Window.orderBy("batch")
    after = batches.select("batch", F.coalesce(F.lead("first").over(ordered), F.min("first").over(Window.partitionBy())).alias("after"))
    following = F.lead("first").over(Window.partitionBy("batch").orderBy("run"))
    return firsts.withColumn("next", following).join(after, "batch").select("run", F.coalesce("next", "after").alias("doc_id"))


def with_next_text(docs: DataFrame, partitions: int) -> DataFrame:
    """``run, doc_id, text, next_id, next_text`` with the document of the next higher id; the first follows the last."""
    own = docs.select(F.floor(F.col("doc_id") / RUN).alias("run"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    borders = own.drop("run").join(_run_borders(docs.select("doc_id")), "doc_id").select("run", "doc_id", "text")
    rows = own.withColumn("border", F.lit(False)).unionByName(borders.withColumn("border", F.lit(True))).repartition(partitions, "run")
    in_order = Window.partitionBy("run").orderBy("border", "doc_id")
    return (rows.withColumns({"next_id": F.lead("doc_id").over(in_order), "next_text": F.lead("text").over(in_order)})
            .where(~F.col("border")).drop("border"))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited text, with two likenesses.

    The edited text has the last half of the characters replaced by as many
    from the start of the next document, or all of it if that is shorter.  Null
    texts count as empty; an empty table gives no rows.
    """
    partitions = max(8, min(50_000, docs.count() // 1000))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (with_next_text(docs, partitions).withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                             F.substring("next_text", F.lit(1), half))))
    keys = ["run", "doc_id", "next_id", "n_chars", "edited_sha256", "version"]
    versions = edited.select("run", "doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                             F.posexplode(F.array("text", "edited")).alias("version", "content"))
    found = versions.withColumn("words", text_words(F.col("content"))).select(*keys, F.explode_outer(terms(F.col("words"))).alias("term"))
    weighted = found.groupBy(*keys, "term").agg(F.count("*").alias("weight"))
    draws = sample(weighted, keys)
    both = stored(draws.groupBy(*keys[:-1]).agg(F.max(F.when(F.col("version") == 0, F.col("draws"))).alias("own"),
                                                F.max(F.when(F.col("version") == 1, F.col("draws"))).alias("edited")))
    following = both.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return both.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"))


def all_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document."""
    return document_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
