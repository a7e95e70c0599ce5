"""Exact Shapley values of a trip's mean path length, looked up in a table of leaves.

These are the path-dependent values of Lundberg, Erion and Lee (2018): where a
coalition of features leaves out the one that a node splits on, the trip goes
down both branches, weighted by the rows they were grown on.

All conditions on a feature along the way to a leaf make up one interval.  Let
``s`` say whether the trip's value lies in it, and let ``r`` be the share of rows
that those steps pass on.  A coalition then reaches the leaf with weight
``product of (s if in the coalition else r)``, so that a leaf's contribution to
each feature depends on the trip only through which intervals it meets.

Leaves that lie close together in a tree share most of these intervals.  Spark
therefore adds up the contributions of such a group of leaves, tree by tree, for
every combination of intervals that a trip can meet.  A trip's values are sums of
one table entry per group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tripscope.functions.workers import ship_by_value
from tripscope.operators.forest_kernels import c_factor, matrix

LEAF_SCHEMA = "tree int, edges array<array<double>>, places array<array<int>>, expected double, contributions binary"
#: Combinations of intervals in the table of one group of leaves, beyond those of a single leaf.
COMBINATIONS = 1024
#: Trees whose intervals are looked up together, and trips explained at once, so that both stay in the processor's cache.
TREES, ROWS = 10, 1024


def contributions(share: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What each leaf adds to its features, for every set of met intervals (bit i: the i-th is met).

    ``share`` has one row per leaf and a column for each of its features.
    """
    n = share.shape[1]
    met = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(float)
    weights = [math.factorial(k) * math.factorial(n - 1 - k) / math.factorial(n) for k in range(n)]
    out = np.zeros((len(share), 1 << n, n))
    for i in range(n):
        by_size = [np.ones((len(share), 1 << n))]  # summed weights of the coalitions of each size among the other features
        for j in set(range(n)) - {i}:
            without, joined = [w * share[:, j, None] for w in by_size] + [0.0], [0.0] + [w * met[:, j] for w in by_size]
            by_size = [a + b for a, b in zip(without, joined)]
        out[:, :, i] = length[:, None] * (met[:, i] - share[:, i, None]) * sum(w * c for w, c in zip(weights, by_size))
    return out


def add_up(group: list[tuple], n_features: int) -> tuple[list, list, np.ndarray]:
    """The edges between a group's intervals, the place of each interval in its table, and the table itself.

    A leaf is given as ``(low, high, features, contributions)``.
    """
    low, high = np.stack([leaf[0] for leaf in group]), np.stack([leaf[1] for leaf in group])
    edges, met, states = [], [], []
    for f in range(n_features):
        ends = np.unique(np.concatenate([low[:, f], high[:, f]]))
        edges.append(ends[np.isfinite(ends)])
        upper = np.append(edges[f], np.inf)[:, None]
        meets = (low[:, f] < upper) & (upper <= high[:, f])
        state = np.arange(len(upper))
        if len(upper) > 1 and not meets[0].any() and not meets[-1].any():  # out of reach on either side is the same
            meets, state[-1] = meets[:-1], 0
        met.append(meets)
        states.append(state)
    shape = [len(m) for m in met]
    table = np.zeros((*shape, n_features))
    for i, (_, _, own, values) in enumerate(group):
        pattern = sum(met[f][:, i].astype(int).reshape([-1 if g == f else 1 for g in range(n_features)]) << k for k, f in enumerate(own))
        for k, f in enumerate(own):
            table[..., f] += values[:, k][pattern]
    steps = np.append(np.cumprod(shape[:0:-1])[::-1], 1).astype(int)
    return edges, [state * step for state, step in zip(states, steps)], table.reshape(-1, n_features)


def leaf_table(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per group of leaves: its intervals for each feature and its contributions; trees are worked out side by side."""
    features = tuple(features)
    n = len(features)

    def leaves(tree: pd.DataFrame) -> pd.DataFrame:
        by_node = {r.node: r for r in tree.itertuples()}

        def below(node: int, low: np.ndarray, high: np.ndarray, share: np.ndarray, used: frozenset) -> tuple[np.ndarray, list[list]]:
            """How often each feature is split on below a node, and the groups of leaves there."""
            at = by_node[node]
            if not isinstance(at.feature, str):
                return np.zeros(n, int), [[(low, high, share, sorted(used), at.depth + float(c_factor([at.size])[0]))]]
            f = features.index(at.feature)
            splits, groups = np.zeros(n, int), []
            for child, is_left in ((int(at.left_child), True), (int(at.right_child), False)):
                lows, highs, shares = low.copy(), high.copy(), share.copy()
                if is_left:
                    highs[f] = min(high[f], at.threshold)
                else:
                    lows[f] = max(low[f], at.threshold)
                shares[f] *= by_node[child].size / at.size
                further, found = below(child, lows, highs, shares, used | {f})
                splits, groups = splits + further, groups + found
            splits[f] += 1
            combinations = math.prod(int(splits[g]) + 1 + (g in used) for g in range(n))
            if len(groups) == 2 and combinations <= COMBINATIONS:
                groups = [groups[0] + groups[1]]
            return splits, groups

        _, groups = below(0, np.full(n, -np.inf), np.full(n, np.inf), np.ones(n), frozenset())
        ends = [(g, *end) for g, group in enumerate(groups) for end in group]
        added: list[list] = [[] for _ in groups]
        for k in {len(own) for *_, own, _ in ends}:
            alike = [end for end in ends if len(end[4]) == k]
            values = contributions(np.array([share[own] for _, _, _, share, own, _ in alike]), np.array([length for *_, length in alike]))
            for (g, low, high, _, own, _), value in zip(alike, values):
                added[g].append((low, high, own, value))
        rows = []
        for group, own in zip(groups, added):
            edges, places, table = add_up(own, n)
            rows.append((tree.tree.iloc[0], edges, places, sum(length * share.prod() for _, _, share, _, length in group), table.tobytes()))
        return pd.DataFrame(rows, columns=["tree", "edges", "places", "expected", "contributions"])

    # The node table is small, so Spark would put all trees into one task.
    tasks = nodes.sparkSession.sparkContext.defaultParallelism
    return nodes.repartition(tasks, "tree").groupBy("tree").applyInPandas(leaves, LEAF_SCHEMA)


def lookup_tables(leaves: DataFrame, n_features: int) -> tuple[list[tuple], float]:
    """The arrays of every few trees and the expected path length.

    A forest has at most 256 leaves a tree by default, whatever the number of trips.
    """
    rows = leaves.toPandas().sort_values("tree", kind="stable")
    number = rows.tree.rank(method="dense").astype(int) - 1
    n_trees = max(1, rows.tree.nunique())
    parts = []
    for _, own in rows.groupby(number // TREES):
        cuts, places = [], []
        for f in range(n_features):
            cuts.append(np.unique(np.concatenate([edges[f] for edges in own.edges])))
            upper = np.append(cuts[f], np.inf)
            places.append(np.stack([np.asarray(place[f])[np.searchsorted(edges[f], upper)] for edges, place in zip(own.edges, own.places)], axis=1))
        parts.append((cuts, places, [np.frombuffer(t).reshape(-1, n_features) / n_trees for t in own.contributions]))
    return parts, float(rows.expected.sum() / n_trees)


def shapley_values(trees: list[tuple], x: np.ndarray) -> np.ndarray:
    """Each feature's part in how far a trip's mean path length is from the expected one."""
    out = np.zeros(x.shape)
    for at in range(0, len(x), ROWS):
        part, total = x[at:at + ROWS], out[at:at + ROWS]
        for cuts, places, tables in trees:
            entry = sum(place.take(np.searchsorted(cut, part[:, f]), axis=0) for f, (cut, place) in enumerate(zip(cuts, places)))
            for index, table in zip(np.ascontiguousarray(entry.T, np.intp), tables):
                total += table.take(index, axis=0)
    return out


def explainer(shared, names: Sequence[str]) -> Callable:
    """Body of a pandas UDF: feature columns in, the score and minus the Shapley values out."""
    def explain(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        trees, expected, usual = shared.value
        for columns in batches:
            values = shapley_values(trees, matrix(columns))
            mean_path = expected + values.sum(axis=1)
            yield pd.DataFrame({"score": 2.0 ** (-mean_path / usual), "mean_path": mean_path} | dict(zip(names, -values.T)))

    return explain


ship_by_value(__name__, matrix.__module__)
