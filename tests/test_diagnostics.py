"""Diagnostics, standardization and PCA on a small hand-checked matrix."""

import numpy as np
import pytest

from clickscope.operators import diagnostics as D
from clickscope.operators import reduction as R

ROWS = [(1, 2, 5), (2, 1, 3), (3, 4, 6), (4, 3, 1), (5, 7, 4), (6, 5, 2)]
COLS = ["x", "y", "z"]


@pytest.fixture(scope="module")
def matrix(spark):
    rows = [(i, float(a), float(b), float(c), 7.0, i % 2) for i, (a, b, c) in enumerate(ROWS)]
    return spark.createDataFrame(
        rows, "visitorid bigint, x double, y double, z double, k double, purchased int"
    )


def test_summary_quartiles(matrix):
    s = {r["feature"]: r for r in D.feature_summary(matrix, COLS).collect()}
    assert (s["x"]["q1"], s["x"]["median"], s["x"]["q3"]) == (2.25, 3.5, 4.75)
    assert s["x"]["count"] == 6
    assert [r["feature"] for r in D.feature_summary(matrix, COLS).collect()] == COLS


def test_null_check_rejects_bad_lists(matrix):
    with pytest.raises(ValueError):
        D.feature_null_check(matrix, [])
    with pytest.raises(ValueError):
        D.feature_null_check(matrix, ["X"])
    assert [r["bad_cells"] for r in D.feature_null_check(matrix, COLS).collect()] == [0, 0, 0]


def test_correlations_and_constant_column(matrix):
    r = {(a, b): v for a, b, v in D.correlation_matrix(matrix, COLS + ["k"]).collect()}
    assert r[("x", "y")] == pytest.approx(0.791795, abs=1e-6)
    assert r[("x", "z")] == pytest.approx(-0.485714, abs=1e-6)
    assert r[("y", "z")] == pytest.approx(0.049487, abs=1e-6)
    assert r[("y", "x")] == r[("x", "y")]
    assert r[("x", "x")] == 1.0
    assert r[("k", "k")] is None and r[("x", "k")] is None
    high = D.high_correlations(D.correlation_matrix(matrix, COLS), COLS)
    assert high.count() == 0


def test_vif(matrix):
    v = {r["feature"]: r for r in D.vif(matrix, COLS).collect()}
    assert round(v["x"]["vif"], 2) == 10.32 and v["x"]["flagged"]
    assert round(v["y"]["vif"], 2) == 7.91
    assert round(v["z"]["vif"], 2) == 3.86
    with_const = {r["feature"]: r["vif"] for r in D.vif(matrix, COLS + ["k"]).collect()}
    assert with_const["k"] >= 1e6


def test_standardize_and_pca(matrix):
    std, scaler = R.standardize(matrix, COLS + ["k"])
    assert scaler.stds[:3] == pytest.approx([1.707825, 1.972027, 1.707825], abs=1e-6)
    arr = np.array([r["features"] for r in std.collect()])
    assert np.allclose(arr[:, 3], 0.0)
    assert np.allclose(arr[:, :3].mean(axis=0), 0.0)
    proj, model = R.pca_project(std, 0.90)
    assert model.ratios[:3] == pytest.approx([0.635797, 0.348029, 0.016174], abs=1e-6)
    assert model.kept == 2
    pcs = np.array([r["pca"] for r in proj.collect()])
    cov = np.cov(pcs.T, bias=True)
    assert abs(cov[0, 1]) < 1e-9 and cov[0, 0] > cov[1, 1]
    with pytest.raises(ValueError):
        R.pca_project(std, 1.0)


def test_exact_quantiles_with_ties_and_large_groups(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    values = np.concatenate([np.zeros(30_000), rng.integers(0, 50, 20_000), rng.normal(size=10_000)])
    rows = [("a", float(v)) for v in values] + [("b", float(v)) for v in values[:7]]
    long = spark.createDataFrame(rows, "feature string, value double")
    got = {r["feature"]: r["q"] for r in D.exact_quantiles(long, [0.25, 0.5, 0.75], accuracy=1000).collect()}
    assert got["a"] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), abs=1e-12)
    assert got["b"] == pytest.approx(list(np.quantile(values[:7], [0.25, 0.5, 0.75])), abs=1e-12)
