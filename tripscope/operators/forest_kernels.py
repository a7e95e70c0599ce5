"""NumPy kernels that grow an isolation forest and score rows with it.

These run inside Spark tasks on Arrow batches; they import only NumPy and
pandas so that they can be pickled by value to executors.

Isolation forest (Liu, Ting and Zhou, 2008): a tree grows on ``m`` rows
until a node holds one row, all its rows are equal, or the depth limit
``ceil(log2 m)`` is reached; a split takes a random feature that varies in
the node and a uniform threshold between its minimum and maximum, and
``x <= threshold`` goes left.  A row's path length in a tree is the leaf
depth plus ``c(leaf size)``; the score is ``2 ** (-mean path / c(m))``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterator, Tuple

import numpy as np
import pandas as pd

EULER_GAMMA = 0.5772156649
#: Leaves looked up together, and rows scored at once, so that both stay in the processor's cache.
LEAVES, ROWS = 6000, 512
#: Path lengths are added up as whole multiples of this, so that equal rows get equal scores in whatever order.
UNIT = 2.0 ** -40
#: Rows that a task scores before it looks for neighbourhoods, rows that it then looks at, and rows for which a box is worth its masks.
MANY_ROWS, SAMPLE, WORTH_MASKS = 50_000, 10_000, 1_000
#: Rows of the sample from which on a box is cut, and the shares of its rows at which cuts are tried.
BOX_ROWS, CUTS = 400, np.array([0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98])


def c_factor(n):
    """Average path length of an unsuccessful search in a binary tree of ``n`` rows."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


@dataclass
class ForestArrays:
    """A forest as flat node arrays; child pointers are global node indices."""

    features: tuple
    tree: np.ndarray
    feat: np.ndarray
    thr: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    depth: np.ndarray
    roots: np.ndarray
    m: int

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    @property
    def leaf_value(self) -> np.ndarray:
        return self.depth.astype(np.float64) + c_factor(self.size)

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, features) -> "ForestArrays":
        """Build from a node table ``(tree, node, feature, threshold, left_child, right_child, size, depth)``."""
        features = tuple(features)
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        tree = nodes["tree"].to_numpy(np.int64)
        node = nodes["node"].to_numpy(np.int64)
        key = tree * (1 << 32) + node
        order = np.argsort(key)
        lookup = dict(zip(key[order].tolist(), order.tolist()))
        fidx = {f: i for i, f in enumerate(features)}
        feat = np.array([fidx[f] if isinstance(f, str) else -1 for f in nodes["feature"]], dtype=np.int64)

        def child(col):
            vals = nodes[col].to_numpy()
            out = np.full(len(nodes), -1, dtype=np.int64)
            for i, v in enumerate(vals):
                if v is not None and not (isinstance(v, float) and math.isnan(v)):
                    out[i] = lookup[int(tree[i]) * (1 << 32) + int(v)]
            return out

        left, right = child("left_child"), child("right_child")
        leaf = (left < 0) | (right < 0)
        feat[leaf] = -1
        thr = nodes["threshold"].to_numpy(np.float64, na_value=np.nan)
        roots = np.array([lookup[int(t) * (1 << 32)] for t in np.unique(tree)], dtype=np.int64)
        size = nodes["size"].to_numpy(np.int64)
        return cls(features, tree, feat, thr, left, right, size,
                   nodes["depth"].to_numpy(np.int64), roots, int(size[roots].max()) if len(roots) else 0)


def leaf_bounds(forest: ForestArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaves that rows can come to, and for every node the bounds of the values that lead there: ``low < x <= high``."""
    low = np.full((len(forest.feat), len(forest.features)), -np.inf)
    high = -low
    at, leaves = forest.roots, []
    while len(at):
        leaves.append(at[forest.feat[at] < 0])
        at = at[forest.feat[at] >= 0]
        f, left, right = forest.feat[at], forest.left[at], forest.right[at]
        threshold = np.where(np.isnan(forest.thr[at]), -np.inf, forest.thr[at])  # no value is at most a missing threshold
        for child in (left, right):
            low[child], high[child] = low[at], high[at]
        high[left, f] = np.minimum(high[left, f], threshold)
        low[right, f] = np.maximum(low[right, f], threshold)
        at = np.concatenate([left, right])
    return np.sort(np.concatenate([at, *leaves])), low, high


@dataclass
class Leaves:
    """Leaves with their tree, path length in ``UNIT`` and, per feature, the bounds of the values that lead there."""

    tree: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, forest: ForestArrays) -> "Leaves":
        leaf, low, high = leaf_bounds(forest)
        return cls(np.searchsorted(forest.tree[forest.roots], forest.tree[leaf]),
                   np.rint(forest.leaf_value[leaf] / UNIT).astype(np.int64), low[leaf].T.copy(), high[leaf].T.copy())

    def within(self, f: int, above: float = -np.inf, up_to: float = np.inf) -> "Leaves":
        """The leaves left to rows whose value of a feature is known to lie in ``above < x <= up_to``."""
        own = (self.low[f] < up_to) & (self.high[f] > above)
        low, high = self.low[:, own], self.high[:, own]
        low[f, low[f] <= above], high[f, high[f] >= up_to] = -np.inf, np.inf
        return Leaves(self.tree[own], self.length[own], low, high)

    def masks(self) -> list[tuple]:
        """Which leaves each interval of a feature's values allows, as bits; about ``LEAVES`` leaves at a time.

        A part holds the edges of the intervals and one row of 64-bit words per
        interval, for each feature, and the path length that each word stands for:
        leaves of equal path length share words.
        """
        part = (np.cumsum(np.bincount(self.tree)) // LEAVES)[self.tree] if len(self.tree) else self.tree
        out = []
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            lengths, kind, count = np.unique(self.length[own], return_inverse=True, return_counts=True)
            own, words = own[np.argsort(kind, kind="stable")], -(-count // 64)
            bit = np.arange(len(own)) + np.repeat(64 * (np.cumsum(words) - words) - (np.cumsum(count) - count), count)
            edges, masks = [], []
            for low, high in zip(self.low[:, own], self.high[:, own]):
                ends = np.unique([low, high])
                edges.append(ends[np.isfinite(ends)])
                upper = np.append(edges[-1], np.inf)
                first, end = np.searchsorted(upper, low, "right"), np.searchsorted(upper, high, "right")
                some = first < end
                # A leaf's bit changes where its values begin and where they end.
                changes = np.zeros((len(upper) + 1, words.sum()), np.uint64)
                for place in (first, end):
                    np.bitwise_xor.at(changes, (place[some], bit[some] // 64), np.uint64(1) << (bit[some] % 64).astype(np.uint64))
                masks.append(np.bitwise_xor.accumulate(changes[:-1], axis=0))
            out.append((edges, masks, np.repeat(lengths, words)))
        return out


def leaf_masks(forest: ForestArrays) -> list[tuple]:
    return Leaves.of(forest).masks()


def path_lengths(masks: list[tuple], X: np.ndarray) -> np.ndarray:
    """Sum of each row's path lengths over all trees.

    A row ends in the one leaf of each tree that all its values allow, so the
    leaves left over are counted by path length; no tree is walked.
    """
    out = np.zeros(len(X), np.int64)
    for at in range(0, len(X), ROWS):
        rows = X[at:at + ROWS]
        for edges, allowed, lengths in masks:
            left = these = None
            for f, (ends, mask) in enumerate(zip(edges, allowed)):
                if not len(ends):  # every value allows the same leaves: all of them
                    continue
                if left is None:
                    left = mask.take(np.searchsorted(ends, rows[:, f]), axis=0)
                    these = np.empty_like(left)
                else:
                    left &= mask.take(np.searchsorted(ends, rows[:, f]), axis=0, out=these, mode="clip")
            if left is None:
                left = allowed[0]
            out[at:at + ROWS] += (np.bitwise_count(left) * lengths).sum(axis=1)
    return out * UNIT


class Neighbourhoods:
    """Path lengths of very many rows, most of which lie close together.

    Rows that are alike can come to few of the leaves.  Once many rows have come, the
    space of their values is cut into boxes, and each box that more rows come to gets
    masks of just the leaves within its reach.  The other rows are looked up among all leaves.
    """

    def __init__(self, leaves: Leaves, masks: list[tuple]):
        self.leaves, self.masks = leaves, masks
        self.seen, self.boxes = 0, None

    def path_lengths(self, X: np.ndarray) -> np.ndarray:
        self.seen += len(X)
        if self.boxes is None and self.seen > MANY_ROWS:
            self.boxes = self._cut(X[:SAMPLE], self.leaves)
        if self.boxes is None:
            return path_lengths(self.masks, X)
        out, others = np.empty(len(X)), []
        todo = [(self.boxes, np.arange(len(X)))]
        while todo:
            box, rows = todo.pop()
            if "halves" in box:
                left = X[rows, box["feature"]] <= box["cut"]
                todo += zip(box["halves"], (rows[left], rows[~left]))
                continue
            box["seen"] += len(rows)
            if "masks" not in box and box["seen"] > WORTH_MASKS:
                box["masks"] = box.pop("leaves").masks()
            if "masks" in box:
                out[rows] = path_lengths(box["masks"], X[rows])
            else:
                others.append(rows)
        if others:
            rows = np.concatenate(others)
            out[rows] = path_lengths(self.masks, X[rows])
        return out

    def _cut(self, rows: np.ndarray, leaves: Leaves) -> dict:
        """Boxes with few leaves where there are many rows, each cut the one that saves most."""
        least, found = len(rows) * len(leaves.tree), None
        if len(rows) >= BOX_ROWS:
            for f, values in enumerate(np.sort(rows, axis=0).T):
                for cut in np.unique(values[(len(values) * CUTS).astype(int)]):
                    n = np.searchsorted(values, cut, "right")
                    work = n * np.count_nonzero(leaves.low[f] < cut) + (len(rows) - n) * np.count_nonzero(leaves.high[f] > cut)
                    if np.isfinite(cut) and n < len(rows) and work < least:
                        least, found = work, (f, cut)
        if not found:
            return {"leaves": leaves, "seen": 0}
        f, cut = found
        left = rows[:, f] <= cut
        return {"feature": f, "cut": cut, "halves": (self._cut(rows[left], leaves.within(f, up_to=cut)),
                                                     self._cut(rows[~left], leaves.within(f, above=cut)))}


def mean_path_length(forest: ForestArrays, X: np.ndarray) -> np.ndarray:
    return path_lengths(leaf_masks(forest), X) / forest.n_trees


def anomaly_score(forest: ForestArrays, X: np.ndarray) -> np.ndarray:
    """``2 ** (-mean path length / c(m))`` in (0, 1]; higher is more unusual."""
    return scores(path_lengths(leaf_masks(forest), X), usual_length(forest))


def usual_length(forest: ForestArrays) -> float:
    """The usual sum of path lengths over all trees."""
    return float(c_factor([forest.m])[0]) * forest.n_trees


def scoring_tables(forest: ForestArrays) -> tuple[Leaves, list[tuple], float]:
    """What scoring needs of a forest: its leaves, their masks, and the usual sum of path lengths."""
    leaves = Leaves.of(forest)
    return leaves, leaves.masks(), usual_length(forest)


def scores(lengths: np.ndarray, usual: float) -> np.ndarray:
    return np.power(2.0, -lengths / np.float64(usual))


# ----------------------------------------------------------------- growing

def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns nodes ``(node, feature, threshold, left, right, size, depth)`` in preorder."""
    nodes: list[list] = []
    stack = [(np.arange(X.shape[0]), 0, None, None)]
    while stack:
        rows, depth, parent, side = stack.pop()
        node_id = len(nodes)
        if parent is not None:
            nodes[parent][3 if side == "L" else 4] = node_id
        sub = X[rows]
        entry = [node_id, -1, None, None, None, len(rows), depth]
        nodes.append(entry)
        if len(rows) <= 1 or depth >= max_depth:
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            continue
        f = int(rng.choice(varying))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= t
        entry[1], entry[2] = f, t
        # Push the right child first so the left subtree is numbered next (preorder).
        stack.append((rows[~go_left], depth + 1, node_id, "R"))
        stack.append((rows[go_left], depth + 1, node_id, "L"))
    return [tuple(e) for e in nodes]


def grow_forest_trees(pool: np.ndarray, trees, sample_size: int, seed: int, features) -> pd.DataFrame:
    """Grow the given tree numbers from a shared pool of training rows."""
    m = min(sample_size, pool.shape[0])
    max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
    out = []
    for t in trees:
        rng = np.random.default_rng([int(seed), int(t)])
        idx = rng.choice(pool.shape[0], size=m, replace=False) if m > 0 else np.array([], dtype=np.int64)
        for node, f, thr, lc, rc, size, depth in grow_tree(pool[idx], rng, max_depth):
            out.append((int(t), node, features[f] if f >= 0 else None, thr, lc, rc, size, depth))
    return pd.DataFrame(out, columns=["tree", "node", "feature", "threshold", "left_child",
                                      "right_child", "size", "depth"]).astype(
        {"tree": "int32", "node": "int32", "threshold": "float64", "size": "int64", "depth": "int32",
         "left_child": "Int32", "right_child": "Int32"})


# ------------------------------------------------------- task-side closures
# Spark ships these closures to Python workers; they see only plain arrays
# from broadcast variables.

def matrix(cols) -> np.ndarray:
    return np.column_stack([np.asarray(c, dtype=np.float64) for c in cols])


def make_score_fn(bc):
    """Iterator pandas UDF body: feature columns in, forest score out."""
    def score(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        leaves, masks, usual = bc.value
        near = Neighbourhoods(leaves, masks)
        for cols in batches:
            yield pd.Series(scores(near.path_lengths(matrix(cols)), usual))

    return score


def make_grow_fn(bc_pool, sample_size, seed, features):
    """mapInPandas body: tree numbers in, node rows out."""
    def grow(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = bc_pool.value
        for part in parts:
            yield grow_forest_trees(pool, part["id"].tolist(), sample_size, seed, features)

    return grow
