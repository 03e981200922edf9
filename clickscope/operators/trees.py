"""Decision trees on binned rows, level by level, for forests and for boosting.

A split is judged by two sums over the rows on either side, ``first`` and ``second``:
the weight of buyers and of all rows in a forest, gradients and curvatures in
boosting.  Both come down to ``first ** 2 / second``, with penalties added in boosting.

These are the steps that a Spark task runs on the rows that it holds; which trees
a task grows, and on which rows, is decided in :mod:`clickscope.operators.models`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

#: Values of each feature are told apart by quantiles.
BINS = 32
TREE_COLUMNS = (
    "tree int, feature array<int>, cut array<int>, left array<int>, "
    "rows array<int>, value array<double>, weight array<double>, gain array<double>"
)
_NOTHING = 1e-6


class Tree(NamedTuple):
    """Nodes in order of depth, by column; the right child follows the left one."""

    feature: np.ndarray  # -1 at a leaf
    cut: np.ndarray  # bins up to this one go left
    left: np.ndarray
    rows: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    gain: np.ndarray


def bin_edges(x: np.ndarray) -> np.ndarray:
    """The quantiles between the bins of each feature, a row for each."""
    return np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T if len(x) else np.zeros((x.shape[1], BINS - 1))


def to_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)


def shrunk(first: np.ndarray, l1: float) -> np.ndarray:
    """``first`` moved towards 0 by the L1 penalty."""
    return np.sign(first) * np.maximum(np.abs(first) - l1, 0)


def node_orders(path: np.ndarray, d: int, seed: int) -> np.ndarray:
    """A random order of ``d`` features for each node, which depends on its path from the root alone."""
    x = path[:, None] * np.uint64(d) + np.arange(d, dtype=np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x.argsort(1)


def grow(
    bins: np.ndarray, first: np.ndarray, second: np.ndarray, orders: Callable[[np.ndarray], np.ndarray], tried: int,
    depth: int | None, least_rows: int = 2, least_second: float = _NOTHING, l1: float = 0.0, l2: float = 0.0, shares: bool = False,
) -> tuple[Tree, np.ndarray]:
    """One tree, whose ``value`` is still ``first``, and the leaf of each row.

    ``orders`` gives an order of features for each node's path, or one for all.  The
    best split of the first ``tried`` counts; a node that none of them splits goes on to
    the next.  ``shares`` says that ``first`` is a part of ``second``, so that a node with
    all or nothing of it is done.
    """
    # Bytes with a row's features side by side, so that most of what is read comes from near memory.
    bins, (n, d) = np.ascontiguousarray(bins), bins.shape
    rows, node, path, leaf = np.arange(n), np.zeros(n, np.int64), np.ones(1, np.uint64), np.zeros(n, np.int64)
    known, levels = 1, []

    def strength(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (shrunk(a, l1) if l1 else a) ** 2 / np.maximum(b + l2, _NOTHING)

    while nodes := len(path):
        all_a, all_b = np.bincount(node, first, nodes), np.bincount(node, second, nodes)
        held = np.bincount(node, minlength=nodes)
        able = held >= least_rows
        if shares:
            able &= np.minimum(all_a, all_b - all_a) > _NOTHING
        if depth is not None and len(levels) >= depth:
            able[:] = False
        order, whole, every, place = orders(path), strength(all_a, all_b), np.arange(nodes), np.arange(len(node)) * d
        gain, feature, cut = np.zeros(nodes), np.full(nodes, -1), np.zeros(nodes, np.int64)
        for turn in range(order.shape[1]):
            todo = able if turn < tried else able & (feature < 0)
            if not todo.any():
                break
            # The nodes to split stay the same until all features to try have been tried.
            if turn == 0 or turn >= tried:
                some = slice(None) if todo.all() else np.flatnonzero(todo[node])
                at, a, b, start, base = node[some], first[some], second[some], place[some], node[some] * BINS
            found = bins[some, order[0, turn]] if len(order) == 1 else bins.take(start + order[:, turn].take(at))
            key = found + base
            left_a = np.bincount(key, a, nodes * BINS).reshape(nodes, BINS).cumsum(1)[:, :-1]
            left_b = np.bincount(key, b, nodes * BINS).reshape(nodes, BINS).cumsum(1)[:, :-1]
            right_b = all_b[:, None] - left_b
            gains = strength(left_a, left_b) + strength(all_a[:, None] - left_a, right_b) - whole[:, None]
            gains[(left_b < least_second) | (right_b < least_second)] = 0
            best = gains.argmax(1)
            top = gains[every, best]
            better = todo & (top > np.maximum(gain, _NOTHING))
            gain[better], cut[better] = top[better], best[better]
            feature[better] = np.broadcast_to(order[:, turn], nodes)[better]
        split = feature >= 0
        left = np.where(split, known + 2 * (np.cumsum(split) - 1), 0)
        levels.append(Tree(feature, cut, left, held, all_a, all_b, gain))
        if not split.all():
            inner = np.flatnonzero(split[node])
            rows, node, first, second = rows[inner], node[inner], first[inner], second[inner]
            bins, place = bins.take(inner, 0), place[: len(inner)]
        node = left.take(node) + (bins.take(place + feature.take(node)) > cut.take(node))
        leaf[rows] = node
        node -= known
        path = (path[split, None] * np.uint64(2) + np.arange(2, dtype=np.uint64)).ravel()
        known += len(path)
    return Tree(*map(np.concatenate, zip(*levels))), leaf


def features_tried(params: dict, d: int) -> int:
    """How many of ``d`` features a forest tries at each node."""
    return max(1, int({"sqrt": np.sqrt, "log2": np.log2}[params["max_features"]](d)))


def grow_forest(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, params: dict, trees: range, seed: int) -> Iterator[Tree]:
    """The numbered trees of a forest, each on rows drawn with replacement; values are shares of buyers.

    What is drawn depends on a tree's number and a node's path only, so a tree with
    stricter limits is the same tree, cut back.
    """
    d = bins.shape[1]
    tried = features_tried(params, d)
    for number in trees:
        times = np.bincount(np.random.default_rng([seed, number]).integers(0, len(bins), len(bins)), minlength=len(bins))
        rows = np.flatnonzero(times)
        drawn = times[rows] * weight[rows]
        tree, _ = grow(
            bins[rows], drawn * label[rows], drawn, lambda path, number=number: node_orders(path, d, seed + number), tried,
            params["max_depth"], params["min_samples_split"], shares=True,
        )
        yield tree._replace(value=tree.value / np.maximum(tree.weight, _NOTHING))


def grow_boosted(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, params: dict, seed: int) -> Iterator[Tree]:
    """Trees that each correct the ones before, on log loss; values add up to the log-odds."""
    n, d = bins.shape
    margin = np.zeros(n)
    for number in range(params["n_estimators"]):
        rng = np.random.default_rng([seed, number])
        drawn = rng.random(n) < params["subsample"]
        rows, rest = np.flatnonzero(drawn), np.flatnonzero(~drawn)
        columns = np.sort(rng.permutation(d)[: max(1, int(params["colsample_bytree"] * d))])[None]
        chance = 1 / (1 + np.exp(-margin[rows]))
        tree, leaf = grow(
            bins[rows], weight[rows] * (chance - label[rows]), weight[rows] * chance * (1 - chance), lambda path, c=columns: c, d,
            params["max_depth"], least_second=1.0, l1=params["reg_alpha"], l2=params["reg_lambda"],
        )
        step = -params["learning_rate"] / np.maximum(tree.weight + params["reg_lambda"], _NOTHING)
        tree = tree._replace(value=step * shrunk(tree.value, params["reg_alpha"]))
        margin[rows] += tree.value[leaf]
        margin[rest] += leaf_values(tree, bins[rest])
        yield tree


def cut_back(tree: Tree, limits: list[tuple[int | None, int]]) -> np.ndarray:
    """For each node, the value of the leaf above or at it once the tree is cut back.

    There is a column for each of ``limits``, a depth and the least rows to split.
    """
    depth = np.array([np.inf if most is None else most for most, _ in limits])
    least = np.array([rows for _, rows in limits])
    value, done = np.repeat(tree.value[:, None], len(limits), 1), np.zeros((len(tree.value), len(limits)), bool)
    nodes, level = np.zeros(1, np.int64), 0
    while len(nodes := nodes[tree.feature[nodes] >= 0]):
        stop = done[nodes] | (tree.rows[nodes, None] < least) | (level >= depth)
        for child in (tree.left[nodes], tree.left[nodes] + 1):
            value[child] = np.where(stop, value[nodes], value[child])
            done[child] = stop
        nodes, level = np.concatenate([tree.left[nodes], tree.left[nodes] + 1]), level + 1
    return value


def leaf_values(tree: Tree, bins: np.ndarray, limits: list[tuple[int | None, int]] | None = None) -> np.ndarray:
    """The value of the leaf that each row reaches.

    With ``limits``, a column for each (depth, least rows to split) to which the tree is
    cut back.
    """
    n, d = bins.shape
    flat, node, rows = bins.ravel(), np.zeros(n, np.int64), np.arange(n)
    while len(rows):
        at = node[rows]
        feature = tree.feature[at]
        inner = feature >= 0
        rows, at, feature = rows[inner], at[inner], feature[inner]
        node[rows] = tree.left[at] + (flat[rows * d + feature] > tree.cut[at])
    return tree.value[node] if limits is None else cut_back(tree, limits)[node]
