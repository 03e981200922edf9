"""Purchase-propensity jobs: training-set preparation, models and their comparison."""

from __future__ import annotations

import json
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import evaluation, explain, models, oversampling, sampling
from clickscope.operators.features import MODEL_INPUTS
from clickscope.plans.segmentation import reduce_visitors
from clickscope.runtime import materialize, stored

NEGATIVES_KEPT = 150_000


#: Keeps the table of a named step and returns it; a run that goes on from an earlier one
#: gives back what it has instead of calling the function.
Keep = Callable[[str, Callable[[], DataFrame]], DataFrame]


def keep_new(step: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Store a step's table in the shared folder."""
    return stored(make(), step)


@dataclass
class Prepared:
    pos_weight: float
    smoted: DataFrame  # visitorid, pca, purchased, synthetic, row_key
    test: DataFrame  # row_id, pca, label


def prepare(projected: DataFrame, keep: Keep = keep_new) -> Prepared:
    """Downsample, split and oversample the visitors' PCA vectors."""

    def split() -> DataFrame:
        down = materialize(sampling.downsample_negatives(projected, NEGATIVES_KEPT))
        return down.join(sampling.stratified_split(down).select("visitorid", "split"), "visitorid")

    visitors = keep("split-visitors", split)
    weights = sampling.class_balance(visitors).where("split = 'train'").agg(F.max("pos_weight")).first()[0]
    train = visitors.where("split = 'train'").drop("split")
    smoted = keep("training-rows", lambda: oversampling.smote(train))
    test = visitors.where("split = 'test'").select(F.col("visitorid").alias("row_id"), "pca", F.col("purchased").cast("int").alias("label"))
    if test.select("label").distinct().count() < 2:
        warnings.warn("the test rows hold a single class", stacklevel=2)
    return Prepared(float(weights or 1.0), smoted, test)


def prepared(spark: SparkSession, base_dir: str) -> Prepared:
    return prepare(reduce_visitors(spark, base_dir).projected)


def downsample_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.downsample_negatives(reduce_visitors(spark, base_dir).projected, NEGATIVES_KEPT)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    down = materialize(downsample_negatives(spark, base_dir))
    return sampling.stratified_split(down)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.class_balance(materialize(stratified_split(spark, base_dir)))


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    split = stratified_split(spark, base_dir)
    return sampling.stratified_folds(split.where(F.col("split") == "train").drop("split"), 5)


def smote(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared(spark, base_dir).smoted.select("visitorid", "pca", "purchased", "synthetic")


# ---------------------------------------------------------------- models

SEARCH_SCHEMA = "model string, draw int, params string, mean_auc double, best boolean"
CV_SCHEMA = "model string, fold int, auc double, mean_auc double, std_auc double"
CURVE_SCHEMA = (
    "model string, fraction double, train_rows bigint, train_auc_mean double, "
    "train_auc_std double, val_auc_mean double, val_auc_std double"
)


@dataclass
class Tuned:
    """A prepared training set with the best settings of the tree models, fitted on all of it."""

    prepared: Prepared
    data: models.Training
    search: DataFrame
    params: dict[str, dict]
    trees: dict[str, DataFrame]


def tune(spark: SparkSession, prep: Prepared, families: tuple[str, ...] = models.BASES, keep: Keep = keep_new) -> Tuned:
    """Search each family's grid and refit its best point."""
    data = models.training_table(prep.smoted)
    grids = {f: models.GRIDS[f] for f in families}
    search = keep("search", lambda: spark.createDataFrame(models.random_search(spark, data, prep.pos_weight, grids), SEARCH_SCHEMA))
    best = {r["model"]: json.loads(r["params"]) for r in search.where("best").collect()}
    params = {f: best[models.MODEL_NAMES[f]] for f in families}
    trees = {f: keep(f"{f}-trees", lambda f=f: models.fit_trees(spark, data, f, params[f], prep.pos_weight)) for f in families}
    return Tuned(prep, data, search, params, trees)


def _scored_table(family: str, scored: DataFrame) -> DataFrame:
    """(model, row_id, label, score, prediction) of scored test rows."""
    prediction = (F.col("score") > 0.5).cast("int").alias("prediction")
    return scored.select(F.lit(models.MODEL_NAMES[family]).alias("model"), "row_id", "label", "score", prediction)


def _logistic(prep: Prepared) -> DataFrame:
    return _scored_table("logistic", models.logistic_scores(prep.smoted, prep.test))


def _trees(t: Tuned, family: str) -> DataFrame:
    return _scored_table(family, models.tree_scores(t.prepared.test, t.trees[family], t.data.edges, family))


def _stacking(spark: SparkSession, t: Tuned, forest: DataFrame, boosting: DataFrame) -> DataFrame:
    """The stacking ensemble's test scores, from those of its base models."""
    fits = models.stacking_fits("test", t.params, (), t.prepared.pos_weight)
    weights = models.fit_stacking(models.fold_scores(spark, t.data, fits)).drop("cell")
    both = forest.select("row_id", "label", F.col("score").alias("f")).join(boosting.select("row_id", F.col("score").alias("b")), "row_id")
    # The weights are a single row.
    scored = both.join(F.broadcast(stored(weights, "stacking")), F.lit(True))
    return _scored_table("stacking", scored.withColumn("score", models.stacked(F.col("f"), F.col("b"))))


def score_tuned(spark: SparkSession, t: Tuned) -> DataFrame:
    """The test visitors as scored by all four models."""
    bases = {family: stored(_trees(t, family), f"{family}-scores") for family in models.BASES}
    return reduce(DataFrame.unionByName, [_logistic(t.prepared), *bases.values(), _stacking(spark, t, **bases)])


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return _logistic(prepared(spark, base_dir))


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trees(tune(spark, prepared(spark, base_dir), ("forest",)), "forest")


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trees(tune(spark, prepared(spark, base_dir), ("boosting",)), "boosting")


def stacking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tune(spark, prepared(spark, base_dir))
    return _stacking(spark, t, *(stored(_trees(t, family), f"{family}-scores") for family in models.BASES))


def random_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return tune(spark, prepared(spark, base_dir)).search


def score_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_tuned(spark, tune(spark, prepared(spark, base_dir)))


def _validated(spark: SparkSession, t: Tuned) -> DataFrame:
    return spark.createDataFrame(models.cross_val_auc(spark, t.data, t.params, t.prepared.pos_weight), CV_SCHEMA)


def cross_val_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _validated(spark, tune(spark, prepared(spark, base_dir)))


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tune(spark, prepared(spark, base_dir))
    return spark.createDataFrame(models.learning_curve(spark, t.data, t.params, t.prepared.pos_weight), CURVE_SCHEMA)


def component_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = tune(spark, prepared(spark, base_dir), ("forest",))
    return models.forest_importance(t.trees["forest"], len(t.data.edges))


def shap_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute SHAP value of each component for the forest and the boosted trees, over all test visitors."""
    t = tune(spark, prepared(spark, base_dir))
    parts = []
    for family in models.BASES:
        values = stored(explain.shap_values(t.prepared.test, t.trees[family], t.data.edges), "shap")
        parts.append(explain.shap_importance(values, models.MODEL_NAMES[family], len(t.data.edges)))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- comparison


RESULT_COLUMNS = ["Model", "CV_AUC", "AUC-ROC", "F1", "Precision", "Recall", "MCC", "Kappa", "Brier"]


def model_results(scored: DataFrame, cv: DataFrame) -> DataFrame:
    """A row per model: CV_AUC, AUC-ROC, F1, Precision, Recall, MCC, Kappa, Brier (4 decimals)."""
    prf = evaluation.precision_recall_f1(scored)
    auc = evaluation.roc_auc(scored)
    mk = evaluation.mcc_kappa(scored)
    br = evaluation.brier_score(scored)
    cvm = cv.groupBy("model").agg(F.first("mean_auc").alias("cv"))
    joined = prf.join(auc, "model").join(mk, "model").join(br, "model").join(cvm, "model", "left")

    def r(name):
        return F.round(F.col(name), 4)

    return joined.select(
        F.col("model").alias("Model"),
        r("cv").alias("CV_AUC"),
        r("auc").alias("AUC-ROC"),
        r("f1").alias("F1"),
        r("precision").alias("Precision"),
        r("recall").alias("Recall"),
        r("mcc").alias("MCC"),
        r("kappa").alias("Kappa"),
        r("brier").alias("Brier"),
    )


FITTED_REPORT_COLUMNS = ["model", "rule", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "f2"]


@dataclass
class FittedReports:
    """What the evaluation says about fitted models, by model."""

    rules: DataFrame  # at the default and at the best cut-offs
    classes: DataFrame
    roc: DataFrame
    precision_recall: DataFrame
    calibration: DataFrame
    sweep: DataFrame
    mcnemar: DataFrame


def judge(scored: DataFrame) -> FittedReports:
    """All evaluation reports on scored rows, which should be a stored table."""
    sweep = evaluation.threshold_sweep(scored)
    best = evaluation.best_thresholds(sweep)
    rule = lambda name, threshold, above: F.struct(F.lit(name).alias("rule"), threshold.alias("threshold"), F.lit(above).alias("above"))
    rules = F.array(
        rule("default", F.lit(0.5), True), rule("best_f1", F.col("f1_threshold"), False), rule("best_f2", F.col("f2_threshold"), False)
    )
    # One row for each model and rule.
    cut = scored.join(F.broadcast(best.select("model", F.inline(rules))), "model")
    buys = F.when(F.col("above"), F.col("score") > F.col("threshold")).otherwise(F.col("score") >= F.col("threshold"))
    y = F.col("label") == 1
    counted = cut.groupBy("model", "rule", "threshold").agg(
        F.count_if(buys & y).alias("tp"), F.count_if(buys & ~y).alias("fp"), F.count_if(~buys & y).alias("fn"), F.count_if(~buys & ~y).alias("tn")
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    judged = counted.withColumns({
        "precision": share(tp, tp + fp), "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn), "f2": share(5 * tp, 5 * tp + 4 * fn + fp),
    })
    return FittedReports(
        judged.select(*FITTED_REPORT_COLUMNS), evaluation.classification_report(scored), evaluation.roc_curve(scored),
        evaluation.pr_curve(scored), evaluation.calibration_curve(scored), sweep, evaluation.mcnemar(scored),
    )


def fitted_model_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four fitted models at the default cut-off and at those of the best F1 and F2.

    The other reports are written beside it in the shared folder.
    """
    reports = judge(stored(score_models(spark, base_dir), "model-scores"))
    for name, table in vars(reports).items():
        if name != "rules":
            stored(table, f"report-{name.replace('_', '-')}")
    return reports.rules


@dataclass
class Prediction:
    results: DataFrame
    scored: DataFrame
    cv: DataFrame
    search: DataFrame
    importance: DataFrame
    feature_importance: DataFrame


def predict_conversion(spark: SparkSession, projected: DataFrame, loadings: DataFrame, keep: Keep = keep_new) -> Prediction:
    """Prepare, tune, fit, evaluate and compare the four models.

    ``projected`` has the visitors' PCA vectors and ``loadings`` the part of each input
    in each component.
    """
    t = tune(spark, prepare(projected, keep), keep=keep)
    scored = keep("model-scores", lambda: score_tuned(spark, t))
    cv = keep("cross-validation", lambda: _validated(spark, t))
    results = keep("model-results", lambda: model_results(scored, cv).coalesce(1))
    importance = models.forest_importance(t.trees["forest"], len(t.data.edges))
    numbered = importance.select(F.expr("CAST(substring(component, 3) AS INT)").alias("component"), "importance")
    by_feature = evaluation.feature_importance(loadings, numbered, MODEL_INPUTS)
    return Prediction(results, scored, cv, t.search, importance, by_feature)
