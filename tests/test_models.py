"""Tree models and their validation against plain versions, on made-up rows."""

import tracemalloc

import numpy as np
import pytest

from clickscope.operators import evaluation, trees

FOREST = {"n_estimators": 10, "max_depth": None, "min_samples_split": 2, "max_features": "sqrt"}
BOOSTING = {
    "n_estimators": 10, "max_depth": 3, "learning_rate": 0.3, "subsample": 1.0, "colsample_bytree": 1.0, "reg_alpha": 0, "reg_lambda": 1,
}
PARAMS = {"forest": FOREST, "boosting": BOOSTING}


def auc(label, score):
    buyers, others = score[label == 1], score[label == 0]
    return ((buyers[:, None] > others).mean() + (buyers[:, None] >= others).mean()) / 2


def test_growing_a_tree_keeps_bins_as_bytes():
    rng = np.random.default_rng(3)
    bins, label = rng.integers(0, trees.BINS, (5_000, 400), np.uint8), rng.integers(0, 2, 5_000)
    params = {"max_depth": 3, "min_samples_split": 2, "max_features": "sqrt"}
    tracemalloc.start()
    list(trees.grow_forest(bins, label, np.ones(5_000), params, range(1), 1))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # The rows drawn take little more than a byte for each of their features.
    assert most < 3 * bins.nbytes


def test_a_tree_is_cut_back_for_all_limits_at_once():
    # The root splits into a leaf and a node of 4 rows, which splits into two leaves.
    tree = trees.Tree(
        feature=np.array([0, -1, 1, -1, -1]), cut=np.array([3, 0, 5, 0, 0]), left=np.array([1, 0, 3, 0, 0]), rows=np.array([9, 5, 4, 2, 2]),
        value=np.array([0.5, 0.1, 0.6, 0.2, 0.9]), weight=np.ones(5), gain=np.zeros(5),
    )
    limits = [(None, 2), (1, 2), (None, 5), (0, 2), (None, 10)]
    values = [[0.5] * 5, [0.1, 0.1, 0.1, 0.5, 0.5], [0.6, 0.6, 0.6, 0.5, 0.5], [0.2, 0.6, 0.6, 0.5, 0.5], [0.9, 0.6, 0.6, 0.5, 0.5]]
    assert trees.cut_back(tree, limits).tolist() == values
    rows = np.array([[3, 9], [4, 5], [4, 6]], np.uint8)
    assert trees.leaf_values(tree, rows, limits).tolist() == [values[1], values[3], values[4]]


def test_reports_on_fitted_models(spark):
    from clickscope.plans.prediction import judge

    scores = [0.1, 0.3, 0.35, 0.5, 0.6, 0.9]
    labels = [0, 1, 0, 1, 0, 1]
    rows = [(m, i, y, s, int(s > 0.5)) for m in "ab" for i, (s, y) in enumerate(zip(scores, labels))]
    scored = spark.createDataFrame(rows, "model string, row_id long, label int, score double, prediction int")
    reports = judge(scored)
    found = {(r["model"], r["rule"]): r for r in reports.rules.collect()}
    assert len(found) == 6
    r = found["a", "default"]
    assert (r["tp"], r["fp"], r["fn"], r["tn"], r["threshold"]) == (1, 1, 2, 2, 0.5)
    assert (r["precision"], r["recall"], r["f1"]) == pytest.approx((1 / 2, 1 / 3, 0.4))
    r = found["b", "best_f1"]  # all from 0.3 on: 3 buyers of 5
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (3, 2, 0, 1) and 0.1 < r["threshold"] <= 0.3
    best = evaluation.best_thresholds(reports.sweep).collect()
    assert all(found[b["model"], "best_f2"]["f2"] == pytest.approx(b["best_f2"]) for b in best)
    assert reports.mcnemar.count() == 1 and reports.classes.count() == 10
