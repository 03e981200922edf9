"""Evaluation metrics on a small hand-checked set of scored rows."""

import pytest

from clickscope.operators import evaluation as E

LABELS = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]
SCORES = {
    "a": [0.9, 0.8, 0.6, 0.35, 0.6, 0.5, 0.25, 0.15, 0.15, 0.0],
    "b": [0.75, 0.45, 0.45, 0.25, 0.85, 0.65, 0.55, 0.15, 0.05, 0.05],
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (m, i + 1, LABELS[i], s[i], int(s[i] > 0.5))
        for m, s in SCORES.items()
        for i in range(10)
    ]
    return spark.createDataFrame(
        rows, "model string, row_id bigint, label int, score double, prediction int"
    )


def by_model(df):
    return {r["model"]: r for r in df.collect()}


def test_confusion_and_rates(scored):
    cm = by_model(E.confusion_matrix(scored))
    assert [cm["a"][c] for c in ("tp", "fp", "fn", "tn")] == [3, 1, 1, 5]
    assert [cm["b"][c] for c in ("tp", "fp", "fn", "tn")] == [1, 3, 3, 3]
    prf = by_model(E.precision_recall_f1(scored))
    assert prf["a"]["f1"] == pytest.approx(0.75)
    assert prf["b"]["precision"] == pytest.approx(0.25)


def test_mcc_kappa_brier(scored):
    mk = by_model(E.mcc_kappa(scored))
    assert mk["a"]["mcc"] == pytest.approx(0.583333, abs=1e-6)
    assert mk["a"]["kappa"] == pytest.approx(0.583333, abs=1e-6)
    assert mk["b"]["mcc"] == pytest.approx(-0.25)
    br = by_model(E.brier_score(scored))
    assert br["a"]["brier"] == pytest.approx(0.135)
    assert br["b"]["brier"] == pytest.approx(0.2705)


def test_auc_and_average_precision(scored):
    auc = by_model(E.roc_auc(scored))
    assert auc["a"]["auc"] == pytest.approx(0.895833, abs=1e-6)
    assert auc["b"]["auc"] == pytest.approx(0.583333, abs=1e-6)
    approx = by_model(E.approx_roc_auc(scored))
    assert approx["a"]["auc_approx"] == pytest.approx(0.895833, abs=1e-3)
    pr = E.pr_curve(scored).collect()
    ap = {r["model"]: r["average_precision"] for r in pr}
    assert ap["a"] == pytest.approx(0.854167, abs=1e-6)
    assert ap["b"] == pytest.approx(0.517857, abs=1e-6)


def test_roc_curve_starts_at_origin(scored):
    roc = [r for r in E.roc_curve(scored).collect() if r["model"] == "a"]
    start = [r for r in roc if r["threshold"] is None]
    assert len(start) == 1 and start[0]["fpr"] == 0.0 and start[0]["tpr"] == 0.0
    top = min((r for r in roc if r["threshold"] is not None), key=lambda r: r["threshold"])
    assert top["fpr"] == 1.0 and top["tpr"] == 1.0


def test_threshold_sweep_and_best(scored):
    sweep = E.threshold_sweep(scored)
    assert sweep.count() == 400
    best = by_model(E.best_thresholds(sweep))
    assert best["a"]["f1_threshold"] == pytest.approx(0.01 + 49 * 0.98 / 199)
    assert best["a"]["best_f1"] == pytest.approx(0.8)
    assert best["a"]["best_f2"] == pytest.approx(0.909091, abs=1e-6)
    assert best["b"]["f1_threshold"] == pytest.approx(0.01 + 29 * 0.98 / 199)
    assert best["b"]["best_f1"] == pytest.approx(0.727273, abs=1e-6)
    assert best["b"]["best_f2"] == pytest.approx(0.869565, abs=1e-6)


def test_calibration(scored):
    got = sorted(
        (r["bin"], r["rows"], round(r["mean_score"], 6), round(r["positive_share"], 6))
        for r in E.calibration_curve(scored.where("model = 'a'")).collect()
    )
    assert got == [
        (0, 1, 0.0, 0.0), (1, 2, 0.15, 0.0), (2, 1, 0.25, 0.0), (3, 1, 0.35, 1.0),
        (4, 1, 0.5, 0.0), (5, 2, 0.6, 0.5), (7, 1, 0.8, 1.0), (8, 1, 0.9, 1.0),
    ]


def test_mcnemar(scored, spark):
    rows = {(r["model_a"], r["model_b"]): r for r in E.mcnemar(scored).collect()}
    ab = rows[("a", "b")]
    assert (ab["both_right"], ab["only_a"], ab["only_b"], ab["neither"]) == (4, 4, 0, 2)
    assert ab["chi2"] == pytest.approx(2.25)
    assert ab["p_value"] == pytest.approx(0.133614, abs=1e-6)
    assert ab["sig"] == "n.s."
    copy = scored.where("model = 'a'").selectExpr("'a2' AS model", "row_id", "label", "score", "prediction")
    same = E.mcnemar(scored.where("model = 'a'").unionByName(copy)).first()
    assert same["chi2"] is None and same["p_value"] == 1.0 and same["sig"] == "n.s."


def test_cut_at_point_three(scored, spark):
    a = scored.where("model = 'a'").selectExpr(
        "model", "row_id", "label", "score", "CAST(score > 0.3 AS INT) AS prediction"
    )
    cm = E.confusion_matrix(a).first()
    assert (cm["tp"], cm["fp"], cm["fn"], cm["tn"]) == (4, 2, 0, 4)
    mk = E.mcc_kappa(a).first()
    assert mk["mcc"] == pytest.approx(0.666667, abs=1e-6)
    assert mk["kappa"] == pytest.approx(0.615385, abs=1e-6)


def test_classification_report(scored):
    rep = {(r["model"], r["row_name"]): r for r in E.classification_report(scored).collect()}
    assert rep[("a", "Purchase")]["support"] == 4
    assert rep[("a", "No Purchase")]["support"] == 6
    assert rep[("a", "accuracy")]["f1"] == pytest.approx(0.8)
    assert rep[("a", "accuracy")]["precision"] is None
    assert rep[("a", "macro avg")]["support"] == 10
