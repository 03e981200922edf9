"""SHAP values of forests and boosted trees (path-dependent TreeSHAP).

Each leaf of a tree is reduced to the distinct features that its path tests: for
feature f, ``z_f`` is the share of training rows that follow the path's splits on f, and
``o_f(x)`` is 1 when x satisfies them.  With the path-dependent value function
v(S) = sum over leaves of value * prod(o_f for f in S, z_f otherwise), the Shapley value
of feature i is

    phi_i(x) = sum over leaves containing i of
               value * (o_i - z_i) * integral from 0 to 1 of prod_{f != i} (z_f (1 - t) + o_f t) dt

The integrand is a polynomial of degree d - 1, with d the leaf's distinct features, so
Gaussian quadrature at d / 2 points is exact.  Rows that satisfy the same splits
of a path share their values.  Trees come to the rows a part at a time (see
:func:`clickscope.operators.models.sum_over_trees`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.models import sum_over_trees
from clickscope.operators.trees import BINS, Tree


class Leaf(NamedTuple):
    features: np.ndarray  # distinct features on the path
    zero: np.ndarray  # z_f per feature
    low: np.ndarray  # the bin of x_f must be > low
    high: np.ndarray  # and <= high
    value: float


def tree_leaves(tree: Tree) -> Iterator[Leaf]:
    """The leaves of a tree with what their paths ask of each feature."""
    nodes = list(zip(*(column.tolist() for column in tree)))
    names = Tree._fields
    feature, cut, left, value, weight = (names.index(n) for n in ("feature", "cut", "left", "value", "weight"))
    stack: list[tuple[int, dict]] = [(0, {})]
    while stack:
        at, path = stack.pop()
        node = nodes[at]
        f = node[feature]
        if f < 0:
            asked = [np.array(c) for c in zip(*path.values())] or [np.empty(0)] * 3
            yield Leaf(np.array(list(path), int), *asked, node[value])
            continue
        zero, low, high = path.get(f, (1.0, -np.inf, np.inf))
        for child, new in ((node[left], (low, min(high, node[cut]))), (node[left] + 1, (max(low, node[cut]), high))):
            stack.append((child, path | {f: (zero * nodes[child][weight] / node[weight], *new)}))


@cache
def _quadrature(d: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that integrate polynomials of degree ``d - 1`` from 0 to 1."""
    points, weights = np.polynomial.legendre.leggauss(-(-d // 2))
    return (points[:, None] + 1) / 2, weights[:, None] / 2


def shap_batch(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """SHAP values (rows x features) of one tree, with its expected value as a last column."""
    n, width = bins.shape
    phi, expected = np.zeros((n, width + 1)), 0.0
    columns, every = bins.T.astype(np.intp, "C"), np.arange(BINS)
    for features, zero, low, high, value in tree_leaves(tree):
        expected += value * zero.prod()
        if len(features) == 0 or value == 0.0:
            continue
        places = np.arange(len(features))
        # For each feature, the bit that a row gets by its bin.
        bits = ((every > low[:, None]) & (every <= high[:, None])) * (1 << places[:, None])
        kind = bits[0].take(columns[features[0]])
        for bit, feature in zip(bits[1:], features[1:]):
            kind += bit.take(columns[feature])
        if 1 << len(features) <= n:
            there = np.bincount(kind, minlength=1 << len(features)) > 0
            kinds, kind = np.flatnonzero(there), (there.cumsum() - 1).take(kind)
        else:
            kinds, kind = np.unique(kind, return_inverse=True)
        ones = kinds[:, None] >> places & 1
        t, weights = _quadrature(len(features))
        factors = zero * (1 - t) + ones[:, None] * t
        others = (weights * factors.prod(2, keepdims=True) / factors).sum(1)
        values = np.zeros((len(kinds), width + 1))
        values[:, features] = value * (ones - zero) * others
        phi += values.take(kind, 0)
    phi[:, -1] = expected
    return phi


def shap_values(rows: DataFrame, grown: DataFrame, edges: np.ndarray) -> DataFrame:
    """``rows`` with ``shap``, a value for each component, and the model's ``expected`` value.

    Together they add up to a forest's score, or the log-odds of boosted trees.
    """
    d = len(edges)
    # Far more work than reading the rows, so that every core should have some.
    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    found = sum_over_trees(spread, grown, edges, shap_batch, d + 1)
    return found.withColumns({"shap": F.slice("total", 1, d), "expected": F.col("total")[d]}).drop("total")


def shap_importance(shap: DataFrame, model_name: str, n_features: int) -> DataFrame:
    """Mean absolute SHAP value per component ('PC1', ...), largest first."""
    means = shap.agg(*[F.avg(F.abs(F.col("shap")[i])).alias(f"c{i}") for i in range(n_features)]).first()
    rows = [(model_name, f"PC{i + 1}", float(means[f"c{i}"] or 0.0), i) for i in range(n_features)]
    rows.sort(key=lambda r: (-r[2], r[3]))
    return shap.sparkSession.createDataFrame(
        [r[:3] for r in rows], "model string, component string, mean_abs_shap double"
    )
