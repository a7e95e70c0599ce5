"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Scores are inner products of whole numbers.  Most pairs need none: every vector
stores its angles to a few reference directions, and by the triangle inequality
the angle between two vectors lies between the difference and the sum of their
angles to any one direction.  The cosines of those limits, times the lengths,
bound the score.  Vectors with like angles form windows, and an anchor is scored
with a window only if the bounds leave room for a score that it looks for.

Anchors are compared with all vectors block by block.  Spark brings each block
of anchors together with each block of vectors, both of bounded size, and merges
the best few of every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.storage import stored

#: Whole numbers per unit of a component.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores between this part of the positive's score, in percent, and all of it.
LEAST_PERCENT = 80
DIRECTIONS = 16
WINDOW = 256
BLOCK = 8192
#: What rounding may add to an angle, and to a score as a part of both lengths.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9

VECTOR = "vec_id bigint, label int, vector array<bigint>, length double, angles array<double>"


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones are filled with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width), column.type.value_type.to_pandas_dtype())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def angles_between(vectors: np.ndarray, lengths: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction of length 1; a right angle for a vector without length."""
    cosines = vectors @ directions.T / np.where(lengths > 0, lengths, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(angles: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float,
                 longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector of a window.

    ``angles`` are those of the anchors, ``low`` and ``high`` the window's limits
    for each direction, ``shortest`` and ``longest`` the limits of its lengths.
    """
    least = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1) - ANGLE_SLACK
    greatest = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + ANGLE_SLACK
    top, bottom = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(greatest, 0, np.pi))
    slack = SCORE_SLACK * lengths * longest + 1e-6
    return (lengths * np.where(bottom > 0, bottom * shortest, bottom * longest) - slack,
            lengths * np.where(top > 0, top * longest, top * shortest) + slack)


def exact_scores(anchors: np.ndarray, vectors: np.ndarray, greatest: float) -> np.ndarray:
    """Inner products of whole numbers; in floating point where no sum can lose a digit."""
    width = min(anchors.shape[1], vectors.shape[1])
    anchors, vectors = anchors[:, :width], vectors[:, :width]
    if greatest < 2 ** 52:
        return (anchors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return anchors @ vectors.T


def best_per_group(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores of each group, equal ones by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, bool)
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order[place < n]


class Block:
    """The vectors of a table, in windows of like angles."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.ids, self.labels, self.lengths = (rows[c].to_numpy() for c in ("vec_id", "label", "length"))
        self.vectors, self.angles = (_matrix(rows[c].combine_chunks()) for c in ("vector", "angles"))
        nearest = self.angles.argmin(axis=1)
        order = np.lexsort((self.angles.min(axis=1), nearest))
        self.windows = [order[i:i + WINDOW] for i in range(0, len(order), WINDOW)]

    def bounds(self, window: np.ndarray, anchors: Block) -> tuple[np.ndarray, np.ndarray]:
        angles, lengths = self.angles[window], self.lengths[window]
        return score_bounds(anchors.angles, anchors.lengths, angles.min(axis=0), angles.max(axis=0), lengths.min(), lengths.max())


def _best_positives(anchors: Block, vectors: Block) -> Iterator[tuple[np.ndarray, ...]]:
    """For each anchor the best scores with other vectors of its label in the block: numbers, places and scores."""
    bounds = [vectors.bounds(w, anchors) for w in vectors.windows]
    enough = np.full(len(anchors.ids), np.iinfo(np.int64).min)
    kept = [np.zeros(0, np.int64)] * 3
    # Windows that may hold high scores come first, so that the others can be passed over.
    for k in sorted(range(len(bounds)), key=lambda k: -bounds[k][1].max()):
        window, asked = vectors.windows[k], np.flatnonzero(bounds[k][1] >= enough)
        if not len(asked):
            continue
        scores = exact_scores(anchors.vectors[asked], vectors.vectors[window], anchors.lengths.max() * vectors.lengths.max())
        fits = (anchors.labels[asked][:, None] == vectors.labels[window]) & (anchors.ids[asked][:, None] != vectors.ids[window])
        fits &= scores >= enough[asked][:, None]
        a, v = np.nonzero(fits)
        merged = [np.concatenate(pair) for pair in zip(kept, (asked[a], window[v], scores[a, v]))]
        best = best_per_group(merged[0], merged[2], vectors.ids[merged[1]], POSITIVES)
        kept = [m[best] for m in merged]
        full = np.flatnonzero(np.bincount(kept[0], minlength=len(enough)) == POSITIVES)
        least = np.full(len(enough), np.iinfo(np.int64).max)
        np.minimum.at(least, kept[0], kept[2])
        enough[full] = least[full]
    yield tuple(kept)


def _best_negatives(anchors: Block, vectors: Block, wanted: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each anchor and positive score the best scores in its range with vectors of other labels in the block.

    ``wanted`` holds the positive scores, a row for each anchor, -1 for none.
    """
    some = np.where(wanted >= 0, wanted, np.iinfo(np.int64).max).min(axis=1)
    highest = wanted.max(axis=1)
    parts = []
    for window in vectors.windows:
        low, high = vectors.bounds(window, anchors)
        asked = np.flatnonzero((low <= highest) & (high * 100 >= some * float(LEAST_PERCENT)))
        if not len(asked):
            continue
        scores = exact_scores(anchors.vectors[asked], vectors.vectors[window], anchors.lengths.max() * vectors.lengths.max())
        others = anchors.labels[asked][:, None] != vectors.labels[window]
        for k in range(wanted.shape[1]):
            score = wanted[asked, k][:, None]
            # The least score that is enough, without a product that may not fit 64 bits.
            least = score // 100 * LEAST_PERCENT + (score % 100 * LEAST_PERCENT + 99) // 100
            a, v = np.nonzero(others & (scores <= score) & (scores >= least) & (score >= 0))
            best = best_per_group(a, scores[a, v], vectors.ids[window[v]], n)
            parts.append((asked[a[best]], np.full(len(best), k), window[v[best]], scores[a[best], v[best]]))
    if parts:
        anchor, k, place, score = (np.concatenate(p) for p in zip(*parts))
        best = best_per_group(anchor * wanted.shape[1] + k, score, vectors.ids[place], n)
        yield anchor[best], k[best], place[best], score[best]


def prepared_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors of whole numbers with length and angles, in blocks: ``VECTOR`` and ``block``.

    Rows with a null label or vector, or a component that is null or not finite,
    are left out.  The reference directions are vectors of the table itself, those
    with the smallest hashes, so that they point to where many vectors lie.
    """
    x = F.col("embedding")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = embeddings.where(F.col("label").isNotNull() & x.isNotNull() & finite).select(
        "vec_id", F.col("label").cast("int").alias("label"), F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("vector"))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).select("vector").toArrow()
    directions = _matrix(sample["vector"].combine_chunks()).astype(float)
    norms = np.linalg.norm(directions, axis=1)
    directions = directions[norms > 0] / norms[norms > 0][:, None]
    if not len(directions):
        directions = np.ones((1, 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(2)).astype(float)
            width = max(vectors.shape[1], directions.shape[1])
            pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
            lengths = np.linalg.norm(vectors, axis=1)
            # The angle to a direction of which a vector lacks components is that of the vector with zeros there.
            angles = angles_between(pad(vectors), lengths, pad(directions))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), pa.array(list(angles), pa.list_(pa.float64()))],
                                             names=["vec_id", "label", "vector", "length", "angles"])

    return stored(usable.mapInArrow(measure, VECTOR))


def _in_blocks(anchors: DataFrame, vectors: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of vectors."""
    n_anchors, n_vectors = (max(1, -(-df.count() // BLOCK)) for df in (anchors, vectors))
    turn = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("anchor_block", turn(n_anchors)).withColumn("vector_block", every(n_vectors))
    right = vectors.withColumn("vector_block", turn(n_vectors)).withColumn("anchor_block", every(n_anchors))
    keys = ["anchor_block", "vector_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def _positives_of_blocks(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
    columns = {c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")}
    if anchors.num_rows and vectors.num_rows:
        a, v = Block(anchors), Block(vectors)
        for anchor, place, score in _best_positives(a, v):
            columns = {"anchor_id": a.ids[anchor], "positive_id": v.ids[place], "positive_score": score}
    return pa.table(columns)


def _negatives_of_blocks(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        columns = {c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")}
        if anchors.num_rows and vectors.num_rows:
            a, v = Block(anchors), Block(vectors)
            lists = anchors.combine_chunks()["positives"].combine_chunks()
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            ids, wanted = np.zeros((2, len(sizes), POSITIVES), np.int64) - 1
            there = np.arange(POSITIVES) < sizes[:, None]
            ids[there], wanted[there] = (lists.flatten().field(k).to_numpy() for k in ("positive_id", "positive_score"))
            for anchor, k, place, score in _best_negatives(a, v, wanted, n):
                columns = {"anchor_id": a.ids[anchor], "positive_id": ids[anchor, k], "negative_id": v.ids[place],
                           "positive_score": wanted[anchor, k], "negative_score": score}
        return pa.table(columns)
    return compare


def _ranked(rows: DataFrame, keys: list[str], of: str, n: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(f"{of}_score"), f"{of}_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, n: int = NEGATIVES) -> DataFrame:
    """For every anchor and each of its five best positives, the ``n`` best negatives that score 80 to 100 % as high.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id``.  Positives are the other vectors of the anchor's
    label with the highest scores.  Equal scores are ordered by smaller id.
    Anchors without a positive or a fitting negative have no rows; nor has an
    empty table.  Vectors of unequal length count as filled with zeros.  Scores
    must fit 64 bits.
    """
    vectors = prepared_vectors(embeddings.select("vec_id", "embedding", "label"))
    anchors = vectors.where(is_anchor)
    found = _in_blocks(anchors, vectors, _positives_of_blocks, "anchor_id bigint, positive_id bigint, positive_score bigint")
    positives = _ranked(found, ["anchor_id"], "positive", POSITIVES).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    asking = stored(anchors.join(positives, "vec_id"))
    rows = _in_blocks(asking, vectors, _negatives_of_blocks(n),
                      "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return _ranked(rows, ["anchor_id", "positive_id"], "negative", n).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


ship_by_value(__name__)
