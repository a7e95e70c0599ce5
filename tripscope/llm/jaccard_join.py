"""Near-duplicate documents by the Jaccard similarity of their word 5-grams.

The overlaps of all documents are the product of the document by n-gram
incidence matrix with its transpose.  Only the part that can matter is worked
out.  The n-grams are dealt over more parts than two linked documents can have
differences, so in one part at least both have the same n-grams.  A column of
the product is such a part with all that a document has in it.  As most parts
hold several n-grams, documents that only have a phrase in common rarely meet.
Of a document's columns, those that few others have are enough: one more than
the possible differences.  For each pair that meets in a column, sizes, a parity
bitmap and a histogram of hashes bound the overlap from above; pairs below the
bound are dropped, and the others' overlaps are counted in full.

Only connections matter, not all pairs of a group.  So in each block of the
product (the documents of one column) all are first compared with one of them,
and then only those that are still in different groups with each other.
Equal sets of n-grams are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import Block, map_blocks, mix, shingles, span_hash
from tripscope.llm.components import components
from tripscope.llm.storage import leaves_only_result, stored

WORDS = 5
#: Least similarity of linked documents, in percent.
SIMILARITY = 80
#: Words of 64 bits in a parity bitmap.
BITMAP = 16
#: Counters in a histogram of n-gram hashes.
COUNTERS = 512
#: Numbers of parts over which n-grams are dealt; documents of like size use the same.
PARTS = np.unique(np.ceil(1.5 ** np.arange(80.0)).astype(np.uint64))
#: Columns treated as frequent, at most; they come last in the order of columns.
FREQUENT = 100_000
#: Documents of one block of texts that must have a column for it to be considered frequent.
FREQUENT_IN_BLOCK = 2
#: Documents of a column that are compared with each other in one piece.
BLOCK_ROWS = 2_000
#: Rows of whole blocks that a task compares at once.
COMPARED_ROWS = 50_000
#: A comparison with one document per column costs as much as comparing this many pairs per incidence.
PAIRS_PER_ROW = 4


def document_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each document, ascending, and how many precede each document.

    A-Z count as a-z.  A text with fewer than five words has one n-gram of all
    its words.
    """
    starts, ends, before = block.words()
    words = span_hash(block.prefix_hash(lower=True), starts, ends)
    n_words = np.diff(before)
    grams = shingles(words, WORDS)
    doc = np.repeat(np.arange(block.n_docs), n_words)[:len(grams)]
    at = np.flatnonzero(np.arange(len(grams)) + WORDS <= before[1:][doc]) if len(grams) else np.zeros(0, np.int64)
    short = np.flatnonzero((n_words > 0) & (n_words < WORDS))
    whole = [shingles(words[before[i]:before[i + 1]], n_words[i])[0] ^ np.uint64(n_words[i]) for i in short]
    docs, grams = np.concatenate([doc[at], short]), np.concatenate([grams[at], np.array(whole, np.uint64)])
    order = np.lexsort((grams, docs))
    docs, grams = docs[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (docs[1:] != docs[:-1])
    return grams[new], np.searchsorted(docs[new], np.arange(block.n_docs + 1))


def _nodes(grams: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[before[1:]] - sums[before[:-1]] + np.diff(before).astype(np.uint64)).view(np.int64)


def possible_differences(size: np.ndarray) -> np.ndarray:
    """How many n-grams at most only one of two linked documents has, if one of them has ``size``."""
    return (size + size * 100 // SIMILARITY) * (100 - SIMILARITY) // (100 + SIMILARITY)


def _column(content: np.ndarray, part: np.ndarray, level: np.ndarray) -> np.ndarray:
    return mix(content + mix(part + (level.astype(np.uint64) << np.uint64(48))))


def document_columns(grams: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every part of each document that has n-grams, as a number for the part and its content.

    A linked document can be larger by a quarter, and may then use the next number
    of parts; so documents near a limit have columns for both.  Returns the
    columns and for each twice its document's number, plus 1 for the second kind.
    """
    size = np.diff(before)
    own, larger = (np.searchsorted(PARTS, 0.3 * n + 4) for n in (size, size * 100 // SIMILARITY))
    doc, columns, owners = np.repeat(np.arange(len(size)), size), [], []
    for second, (level, used) in enumerate(((own, size > 0), (larger, larger > own))):
        at = np.flatnonzero(used[doc])
        part = mix(grams[at] ^ np.uint64(0x2545F4914F6CDD1D)) % PARTS[level[doc[at]]]
        order = np.lexsort((part, doc[at]))
        at, part = at[order], part[order]
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (doc[at][1:] != doc[at][:-1])])) if len(at) else at
        content = np.add.reduceat(mix(grams[at] ^ np.uint64(0x9E6C63D0876A9A35)), first) if len(at) else grams[:0]
        columns.append(_column(content, part[first], level[doc[at[first]]]))
        owners.append(2 * doc[at[first]] + second)
    return np.concatenate(columns), np.concatenate(owners)


def _empty_columns(size: int, second: bool) -> np.ndarray:
    """Columns of parts without n-grams, for the rare document that has n-grams in fewer parts than it needs.

    All parts are given; those that do hold n-grams do no harm.
    """
    level = np.searchsorted(PARTS, 0.3 * (size * 100 // SIMILARITY if second else size) + 4)
    part = np.arange(PARTS[level], dtype=np.uint64)
    return _column(np.zeros(len(part), np.uint64), part, np.full(len(part), level))


def _commonness(columns: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """0 for columns that are not among the frequent ones, which come most frequent first; for those, higher for more frequent."""
    if not len(frequent):
        return np.zeros(len(columns), np.int64)
    order = np.argsort(frequent)
    at = order[np.minimum(np.searchsorted(frequent, columns, sorter=order), len(frequent) - 1)]
    return np.where(frequent[at] == columns, len(frequent) - at, 0)


def needed_columns(grams: np.ndarray, before: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns of each document of which a linked document must share one, with the document's number.

    They are the first in an order that is the same for all documents: rare
    columns, then the frequent ones, most frequent last.
    """
    columns, owner = document_columns(grams, before)
    needed = possible_differences(np.diff(before)) + 1
    order = np.lexsort((columns, _commonness(columns, frequent), owner))
    columns, owner = columns[order], owner[order]
    new = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, bool)
    place = np.arange(len(owner)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(owner) else owner
    taken = place < needed[owner // 2]
    found, docs = [columns[taken]], [owner[taken] // 2]
    last = np.concatenate([new[1:], [True]]) if len(owner) else new
    for o, there in zip(owner[last].tolist(), (place[last] + 1).tolist()):
        if there < needed[o // 2]:
            found.append(_empty_columns(int(before[o // 2 + 1] - before[o // 2]), o % 2 == 1))
            docs.append(np.full(len(found[-1]), o // 2))
    return np.concatenate(found), np.concatenate(docs)


def _profiles(block: Block) -> dict:
    grams, before = document_sets(block)
    size = np.diff(before)
    doc = np.repeat(np.arange(block.n_docs), size)
    bits = np.zeros((block.n_docs, BITMAP * 64), np.uint8)
    np.add.at(bits, (doc, (grams >> np.uint64(7)) % np.uint64(BITMAP * 64)), 1)
    maps = np.packbits(bits & 1, axis=1).view(np.int64)
    places = (grams >> np.uint64(20)) % np.uint64(COUNTERS) + (doc * COUNTERS).astype(np.uint64)
    histograms = np.minimum(np.bincount(places.astype(np.int64), minlength=block.n_docs * COUNTERS), 255).astype(np.uint8).reshape(-1, COUNTERS)
    distinct, counts = np.unique(document_columns(grams, before)[0], return_counts=True)
    frequent = distinct[counts >= FREQUENT_IN_BLOCK].view(np.int64)
    owners = counts[counts >= FREQUENT_IN_BLOCK]
    return {"doc_id": block.column("doc_id"), "n_shingles": size, "node": _nodes(grams, before), "bitmap": list(maps),
            "histogram": [h.tobytes() for h in histograms],
            "frequent": [frequent] + [frequent[:0]] * (block.n_docs - 1),
            "owners": [owners] + [owners[:0]] * (block.n_docs - 1)}


def needed_overlap(a: Column, b: Column) -> Column:
    """Least number of common n-grams of two sets of sizes ``a`` and ``b`` that are linked."""
    return F.ceil(SIMILARITY * (a + b) / (100 + SIMILARITY))


def _incidence(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``gram, node, size``: the columns of each document that any linked document must share one of."""
    def rows(block: Block) -> dict:
        grams, before = document_sets(block)
        columns, doc = needed_columns(grams, before, frequent)
        return {"gram": columns.view(np.int64), "node": _nodes(grams, before)[doc], "size": np.diff(before)[doc].astype(np.int32)}
    return map_blocks(docs, rows, "gram long, node long, size int")


def _only_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of column and node, each pair once, and only columns that several nodes have."""
    held, shared = None, False
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch])
        gram, node = rows["gram"].to_numpy(), rows["node"].to_numpy()
        if not len(gram):
            continue
        new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])]))
        same = gram[new][1:] == gram[new][:-1]
        keep = np.concatenate([[shared and held is not None], same]) | np.concatenate([same, [False]])
        # What follows the last row decides about it.
        shared, held = bool(keep[-1]), rows.slice(int(new[-1]), 1).combine_chunks().to_batches()[0]
        yield from rows.take(new[:-1][keep[:-1]]).to_batches()
    if shared:
        yield held


def _sets(docs: DataFrame) -> DataFrame:
    def rows(block: Block) -> dict:
        grams, before = document_sets(block)
        return {"node": _nodes(grams, before), "grams": [grams[a:b].tobytes() for a, b in zip(before[:-1], before[1:])]}
    return map_blocks(docs, rows, "node long, grams binary")


def _bound_by_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps pairs whose histograms allow them to be linked; this also parts long texts, whose bitmaps are too full to tell."""
    for batch in batches:
        a, b, size, x, y = batch.columns
        if not batch.num_rows:
            continue
        x, y = (np.frombuffer(b"".join(h.to_pylist()), np.uint8).reshape(-1, COUNTERS).astype(np.int16) for h in (x, y))
        total, unequal = size.to_numpy(), np.abs(x - y).sum(1, dtype=np.int64)
        possible = pa.array(total - unequal >= 2 * -(-SIMILARITY * total // (100 + SIMILARITY)))
        yield pa.RecordBatch.from_arrays([a.filter(possible), b.filter(possible)], ["a", "b"])


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, x, y = batch.columns
        overlap = [len(np.intersect1d(np.frombuffer(p.as_buffer(), np.uint64), np.frombuffer(q.as_buffer(), np.uint64), assume_unique=True))
                   for p, q in zip(x, y)]
        yield pa.RecordBatch.from_arrays([a, b, pa.array(overlap, pa.int64()), pa.array([len(p.as_buffer()) // 8 for p in x], pa.int64()),
                                          pa.array([len(q.as_buffer()) // 8 for q in y], pa.int64())], ["a", "b", "overlap", "size_a", "size_b"])


@leaves_only_result
def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes that are similar enough."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("bitmap").alias(f"bits_{name}"))
    unequal = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    size = F.col("size_a") + F.col("size_b")
    allowed = (pairs.join(side("a"), "a").join(side("b"), "b")
               .where(size - unequal >= 2 * needed_overlap(F.col("size_a"), F.col("size_b"))).select("a", "b", size.cast("long").alias("size")))
    counts = nodes.select("node", "histogram")
    possible = stored(allowed.join(counts.toDF("a", "counts_a"), "a").join(counts.toDF("b", "counts_b"), "b")
                      .select("a", "b", "size", "counts_a", "counts_b").mapInArrow(_bound_by_histograms, "a long, b long"))
    wanted = possible.select(F.col("a").alias("node")).unionByName(possible.select(F.col("b").alias("node"))).distinct().join(nodes, "node").select("doc_id")
    sets = stored(_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")))
    counted = (possible.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b").select("a", "b", "grams_a", "grams_b")
               .mapInArrow(_count_overlaps, "a long, b long, overlap long, size_a long, size_b long"))
    return counted.where(100 * F.col("overlap") >= SIMILARITY * (size - F.col("overlap"))).select("a", "b")


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each block of the product that its bounds allow; rows come in order of column and block pair.

    Many blocks are compared at once: with rows sorted by size within their
    block, each meets the next one, then the one after it, as long as the sizes
    are close enough.
    """
    def block_starts(rows: pa.Table) -> np.ndarray:
        new = np.ones(rows.num_rows, bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in (rows[c].to_numpy() for c in ("gram", "one", "other"))], axis=0)
        return new

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        block, size = np.cumsum(block_starts(rows)), rows["size"].to_numpy().astype(np.int64)
        order = np.lexsort((size, block))
        block, size = block[order], size[order]
        node, label, own, one, other = (rows[c].to_numpy()[order] for c in ("node", "label", "own", "one", "other"))
        bits = rows["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP)[order]
        last = np.searchsorted((block << 40) + size, (block << 40) + size * 100 // SIMILARITY, side="right")
        row, step = np.arange(len(node)), 1
        while len(row := row[row + step < last[row]]):
            x = row[(label[row] != label[row + step]) & ((one[row] == other[row]) | (own[row] != own[row + step]))]
            y = x + step
            total = size[x] + size[y]
            possible = total - np.bitwise_count(bits[x] ^ bits[y]).sum(1, dtype=np.int64) >= 2 * -(-SIMILARITY * total // (100 + SIMILARITY))
            a, b = node[x[possible]], node[y[possible]]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            step += 1

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= COMPARED_ROWS:
            rows = pa.Table.from_batches(held)
            whole = int(np.flatnonzero(block_starts(rows))[-1])
            yield from pairs(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held:
        yield from pairs(pa.Table.from_batches(held))


def _possible_across(labelled: DataFrame, in_group: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of nodes of different groups that share a column and that sizes and bitmaps allow to be linked.

    A column of many documents is cut into blocks, and every pair of blocks is
    a task's work of its own.
    """
    open_ = (in_group.groupBy("gram").agg(F.count("*").alias("labels"), F.sum("n").alias("all")).where("labels > 1")
             .select("gram", F.ceil(F.col("all") / BLOCK_ROWS).cast("int").alias("blocks")))
    rows = (labelled.drop("size", "shared").join(open_, "gram").join(nodes.select("node", "size", "bitmap"), "node")
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    dealt = rows.select("gram", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"), "own", "node", "label", "size", "bitmap")
    return (dealt.repartition("gram", "one", "other").sortWithinPartitions("gram", "one", "other")
            .mapInArrow(_compare_blocks, "a long, b long"))


@leaves_only_result
def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the least document id that links lead to.

    Documents are linked when the sets of their 5-word runs have a Jaccard
    similarity of 0.8 or more.  Texts without words, empty or null, have no
    n-grams and no links.
    """
    profiles = stored(map_blocks(docs, _profiles, "doc_id long, n_shingles long, node long, bitmap array<long>, histogram binary, frequent array<long>, owners array<long>"))
    frequent = (profiles.select(F.inline(F.arrays_zip("frequent", "owners"))).groupBy(F.col("frequent").alias("gram"))
                .agg(F.sum("owners").alias("documents")).orderBy(F.desc("documents"), "gram").limit(FREQUENT).collect())
    order = np.array([r.gram for r in frequent], np.int64).view(np.uint64)
    nodes = stored(profiles.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bitmap").alias("bitmap"),
        F.first("histogram").alias("histogram")))
    rows = _incidence(docs, order)
    incidence = stored(rows.repartition("gram").sortWithinPartitions("gram", "node").mapInArrow(_only_shared, rows.schema))

    # How much of a document's columns it shares: highest for the text from which a group's copies were edited.
    typical = incidence.groupBy("node").agg((F.count("*") / F.first("size")).alias("shared"))
    incidence = stored(incidence.join(typical, "node"))
    links, turn = None, 0
    labelled = incidence.withColumn("label", F.col("node"))
    before = incidence.groupBy("gram").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    while True:
        # In each column, everything is compared with a typical document, another one every turn.
        chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        place = -F.col("shared") * (1 - chance * min(turn, 4) / 4) - chance / (1 << 20)
        first = labelled.groupBy("gram").agg(F.min(place).alias("place"))
        pivots = labelled.withColumn("place", place).join(first, ["gram", "place"]).select("gram", F.col("node").alias("a"), F.col("label").alias("label_a"))
        star = labelled.join(pivots, "gram").where("label != label_a").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
        found = _links(star, nodes, docs)
        any_new = not found.isEmpty()
        links = found if links is None else links.unionByName(found)
        labels = components(links)
        labelled = stored(incidence.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
        in_group = labelled.groupBy("gram", "label").agg(F.count("*").alias("n"))
        open_ = in_group.groupBy("gram").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("joined"))
        left = open_.agg(F.sum((F.col("all") * F.col("all") - F.col("joined")) / 2).alias("pairs"), F.sum("all").alias("rows")).first()
        turn += 1
        # Documents that only have a phrase in common stay apart however often they are compared.
        cost = PAIRS_PER_ROW * (left.rows or 0)
        if not any_new or (left.pairs or 0) <= cost or before - left.pairs <= cost:
            break
        before = left.pairs
    if left.pairs:
        across = _possible_across(labelled, in_group, nodes).distinct()
        found = _links(across, nodes, docs)
        if not found.isEmpty():
            labels = components(links.unionByName(found))
    grouped = profiles.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("label", "node").alias("label"))
    least = grouped.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.where("n_shingles > 0").join(least, "label").select("doc_id", "n_shingles", "component_id").unionByName(
        profiles.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


ship_by_value(__name__)
