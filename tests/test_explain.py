"""TreeSHAP of small fitted ensembles against model outputs and brute force."""

import itertools
import math

import numpy as np
import pytest

from clickscope.operators import explain, trees

PARAMS = {
    "forest": {"n_estimators": 3, "max_depth": 3, "min_samples_split": 2, "max_features": "sqrt"},
    "boosting": {"n_estimators": 3, "max_depth": 3, "learning_rate": 0.2, "subsample": 0.9, "colsample_bytree": 1.0, "reg_alpha": 0.1, "reg_lambda": 1},
}


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3))
    x[:, 2] = 1.0  # a constant feature, made up for the test
    y = ((x[:, 0] + 0.5 * x[:, 1]) > 0).astype(int)
    rows = [(i, [float(v) for v in x[i]], int(y[i])) for i in range(len(x))]
    return spark.createDataFrame(rows, "row_key long, pca array<double>, purchased int")


def _brute_force(x, grown, n):
    """Exact Shapley values of the path-dependent value function."""
    leaves = [leaf for tree in grown for leaf in explain.tree_leaves(tree)]

    def value(subset):
        total = 0.0
        for leaf in leaves:
            w = leaf.value
            for f, z, lo, hi in zip(leaf.features, leaf.zero, leaf.low, leaf.high):
                w *= float(lo < x[f] <= hi) if f in subset else z
            total += w
        return total

    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                wt = math.factorial(r) * math.factorial(n - r - 1) / math.factorial(n)
                phi[i] += wt * (value(set(s) | {i}) - value(set(s)))
    return phi


def test_many_rows_are_told_apart_without_sorting(monkeypatch):
    rng = np.random.default_rng(2)
    bins, label = rng.integers(0, trees.BINS, (500, 4), np.uint8), rng.integers(0, 2, 500)
    (tree,) = trees.grow_forest(bins, label, np.ones(500), PARAMS["forest"] | {"max_depth": 5}, range(1), 1)
    # A single row has fewer rows than its path has patterns.
    alone = np.concatenate([explain.shap_batch(tree, bins[i : i + 1]) for i in range(20)])
    sorts = []
    monkeypatch.setattr(np, "unique", lambda *args, **kwargs: sorts.append(args))
    together = explain.shap_batch(tree, bins)
    assert not sorts
    assert np.allclose(together[:20], alone)
