"""Model evaluation over a long table of scored rows.

Every function takes ``(model, row_id, label, score, prediction)`` rows and
groups by ``model``, so one job evaluates any number of models.

Curves and exact AUC need running sums over scores.  A window partitioned by
model alone would put a model's whole test set in one task, so scores are
first reduced to one row per distinct score, cut into equal-width buckets per
model, and bucket totals (a table of models x buckets rows) give each
bucket's offset; the running sum inside a bucket is a window over that
bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.stats import chi2_sf_1dof

SWEEP_STEPS = 200
SWEEP_LOW = 0.01
SWEEP_SPAN = 0.98
SCORE_BUCKETS = 4096
HISTOGRAM_BINS = 100_000
CLASS_NAMES = ("No Purchase", "Purchase")


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """tp, fp, fn, tn per model."""
    p, y = F.col("prediction"), F.col("label")
    return scored.groupBy("model").agg(
        F.count_if((p == 1) & (y == 1)).cast("bigint").alias("tp"),
        F.count_if((p == 1) & (y == 0)).cast("bigint").alias("fp"),
        F.count_if((p == 0) & (y == 1)).cast("bigint").alias("fn"),
        F.count_if((p == 0) & (y == 0)).cast("bigint").alias("tn"),
    )


def _prf(tp: Column, fp: Column, fn: Column):
    return (
        _safe_ratio(tp, tp + fp),
        _safe_ratio(tp, tp + fn),
        _safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
    )


def precision_recall_f1(scored: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the purchase class; 0 on a zero denominator."""
    cm = confusion_matrix(scored)
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return cm.select("model", p.alias("precision"), r.alias("recall"), f.alias("f1"))


def mcc_kappa(scored: DataFrame) -> DataFrame:
    """Matthews correlation (0 when undefined) and Cohen's kappa (null when pe = 1)."""
    cm = confusion_matrix(scored)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(den > 0, (tp * tn - fp * fn) / den).otherwise(F.lit(0.0))
    po = (tp + tn) / n
    pe = ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n)
    kappa = F.when(pe != 1.0, (po - pe) / (F.lit(1.0) - pe))
    return cm.select("model", mcc.alias("mcc"), kappa.alias("kappa"))


def brier_score(scored: DataFrame) -> DataFrame:
    """Mean squared difference between score and label per model."""
    return scored.groupBy("model").agg(
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier")
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Per model: both classes, accuracy, macro and weighted averages."""
    cm = confusion_matrix(scored)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    w0, w1 = s0.cast("double") / n, s1.cast("double") / n
    rows = F.array(
        row(CLASS_NAMES[0], p0, r0, f0, s0),
        row(CLASS_NAMES[1], p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), (tp + tn).cast("double") / n, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n),
    )
    return cm.select("model", F.inline(rows))


# ---------------------------------------------------------------- running sums


def score_cumulatives(scored: DataFrame, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One row per (model, distinct score) with class counts and running sums.

    Columns: model, score, pos, neg, pos_below, neg_below (rows with a
    strictly smaller score), P, N (class totals of the model).
    """
    y = F.col("label")
    per_score = scored.groupBy("model", "score").agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    ranges = scored.groupBy("model").agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(
        width > 0,
        F.least(
            F.floor((F.col("score") - F.col("_lo")) / width * F.lit(buckets)),
            F.lit(buckets - 1),
        ),
    ).otherwise(F.lit(0)).cast("int")
    # ranges has one row per model, a handful of rows.
    per_score = per_score.join(F.broadcast(ranges), "model").withColumn("_b", bucket)
    totals = per_score.groupBy("model", "_b").agg(
        F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn")
    )
    before = Window.partitionBy("model").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model")
    # models x buckets rows: bounded by ``buckets`` per model.
    offsets = totals.select(
        "model",
        "_b",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    joined = per_score.join(F.broadcast(offsets), ["model", "_b"])
    inside = Window.partitionBy("model", "_b").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return joined.select(
        "model",
        "score",
        "pos",
        "neg",
        (F.col("_op") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("_on") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
        "P",
        "N",
    )


def roc_auc(scored: DataFrame, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Exact ROC AUC per model (ties count one half); null with one class."""
    cum = score_cumulatives(scored, buckets)
    auc = cum.groupBy("model").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_w"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return auc.select(
        "model",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N")))
        .cast("double")
        .alias("auc"),
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """(model, threshold, fpr, tpr): a starting point, then every distinct score."""
    cum = score_cumulatives(scored)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    points = cum.select(
        "model",
        F.col("score").alias("threshold"),
        F.try_divide(fp.cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(tp.cast("double"), F.col("P")).alias("tpr"),
    )
    start = (
        cum.groupBy("model")
        .agg(F.first("P").alias("P"), F.first("N").alias("N"))
        .select(
            "model",
            F.lit(None).cast("double").alias("threshold"),
            F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
            F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
        )
    )
    return start.unionByName(points)


def pr_curve(scored: DataFrame) -> DataFrame:
    """(model, threshold, precision, recall, average_precision) per distinct score."""
    cum = score_cumulatives(scored)
    tp = (F.col("P") - F.col("pos_below")).cast("double")
    fp = (F.col("N") - F.col("neg_below")).cast("double")
    points = cum.select(
        "model",
        F.col("score").alias("threshold"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, F.col("P")).alias("recall"),
        (F.try_divide(F.col("pos").cast("double"), F.col("P")) * F.try_divide(tp, tp + fp)).alias("_ap"),
    )
    ap = points.groupBy("model").agg(F.sum("_ap").alias("average_precision"))
    start = ap.select(
        "model",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    curve = start.unionByName(points.drop("_ap"))
    # ap has one row per model.
    return curve.join(F.broadcast(ap), "model")


def approx_roc_auc(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """ROC AUC from per-model score histograms of ``bins`` equal-width bins.

    Pairs inside one bin count one half, so the error is at most half the
    share of positive-negative pairs that share a bin.  The histogram has at
    most models x bins rows, independent of the test-set size.
    """
    y = F.col("label")
    ranges = scored.groupBy("model").agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    b = F.when(
        width > 0,
        F.least(F.floor((F.col("score") - F.col("_lo")) / width * F.lit(bins)), F.lit(bins - 1)),
    ).otherwise(F.lit(0))
    hist = (
        scored.join(F.broadcast(ranges), "model")
        .groupBy("model", b.alias("bin"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )
    before = Window.partitionBy("model").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    out = hist.groupBy("model").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_w"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return out.select(
        "model",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_w") / (F.col("P") * F.col("N")))
        .cast("double")
        .alias("auc_approx"),
    )


# ---------------------------------------------------------------- thresholds


def sweep_threshold(i: Column) -> Column:
    """t_i = 0.01 + i * 0.98 / 199, evaluated in the same order as in Python."""
    return F.lit(SWEEP_LOW) + i.cast("double") * F.lit(SWEEP_SPAN) / F.lit(float(SWEEP_STEPS - 1))


def _sweep_index(score: Column) -> Column:
    """Largest i with t_i <= score (-1 below the grid, 199 above it)."""
    guess = F.floor((score - F.lit(SWEEP_LOW)) * F.lit(float(SWEEP_STEPS - 1)) / F.lit(SWEEP_SPAN))
    g = F.least(F.greatest(guess, F.lit(-1)), F.lit(SWEEP_STEPS - 1)).cast("int")
    down = F.when((g >= 0) & (score < sweep_threshold(g)), g - 1).otherwise(g)
    return F.when(
        (down < SWEEP_STEPS - 1) & (score >= sweep_threshold(down + 1)), down + 1
    ).otherwise(down)


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """F1 and F2 per model at 200 cut-offs; a row is positive when score >= t.

    Rows are counted once into the grid cell below their score (a table of
    at most 201 cells per model); the counts at or above each cut-off are
    running sums over that small table.
    """
    y = F.col("label")
    hist = scored.groupBy("model", _sweep_index(F.col("score")).alias("idx")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    models = hist.groupBy("model").agg(F.sum("pos").alias("P"))
    grid = models.select(
        "model", "P", F.explode(F.sequence(F.lit(0), F.lit(SWEEP_STEPS - 1))).alias("idx")
    )
    cells = grid.join(hist, ["model", "idx"], "left").select(
        "model",
        "idx",
        "P",
        F.coalesce(F.col("pos"), F.lit(0)).alias("pos"),
        F.coalesce(F.col("neg"), F.lit(0)).alias("neg"),
    )
    above = Window.partitionBy("model").orderBy(F.desc("idx")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = cells.select(
        "model", "idx", "P",
        F.sum("pos").over(above).alias("tp"),
        F.sum("neg").over(above).alias("fp"),
    )
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    fn = F.col("P") - tp

    def fbeta(beta2: float) -> Column:
        return _safe_ratio(F.lit(1 + beta2) * tp, F.lit(1 + beta2) * tp + F.lit(beta2) * fn + fp)

    return cum.select(
        "model",
        F.col("idx").cast("int").alias("idx"),
        sweep_threshold(F.col("idx")).alias("threshold"),
        fbeta(1.0).alias("f1"),
        fbeta(4.0).alias("f2"),
    )


def best_thresholds(sweep: DataFrame) -> DataFrame:
    """Per model, the threshold maximising F1 and the one maximising F2 (lowest on a tie)."""

    def best(metric: str):
        w = Window.partitionBy("model").orderBy(F.desc(metric), F.asc("threshold"))
        return (
            sweep.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select("model", F.col("threshold").alias(f"{metric}_threshold"), F.col(metric).alias(f"best_{metric}"))
        )

    return best("f1").join(best("f2"), "model")


def calibration_curve(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score and positive share per non-empty equal-width bin, closed on the right."""
    score = F.col("score")
    edges = [F.when(score > F.lit(i / bins), 1).otherwise(0) for i in range(1, bins)]
    b = sum(edges[1:], edges[0])
    return scored.groupBy("model", b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_share"),
    )


def mcnemar(scored: DataFrame) -> DataFrame:
    """Pairwise McNemar tests (continuity-corrected) on rows matched by row_id.

    The rows are pivoted to one row per row_id with a right/wrong flag per
    model, so every pair is counted in a single aggregate without a join.
    """
    models = sorted(r[0] for r in scored.select("model").distinct().collect())
    right = (F.col("prediction") == F.col("label")).cast("int")
    wide = scored.groupBy("row_id").pivot("model", models).agg(F.max(right))
    aggs, pairs = [], []
    for i, a in enumerate(models):
        for b in models[i + 1:]:
            ra, rb = F.col(f"`{a}`"), F.col(f"`{b}`")
            tag = f"{len(pairs)}"
            aggs += [
                F.count_if((ra == 1) & (rb == 1)).alias(f"rr{tag}"),
                F.count_if((ra == 1) & (rb == 0)).alias(f"rw{tag}"),
                F.count_if((ra == 0) & (rb == 1)).alias(f"wr{tag}"),
                F.count_if((ra == 0) & (rb == 0)).alias(f"ww{tag}"),
            ]
            pairs.append((a, b, tag))
    spark = scored.sparkSession
    schema = (
        "model_a string, model_b string, both_right bigint, only_a bigint, only_b bigint, "
        "neither bigint, chi2 double, p_value double, sig string"
    )
    if not pairs:
        return spark.createDataFrame([], schema)
    counts = wide.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("model_a"),
                F.lit(b).alias("model_b"),
                F.col(f"rr{t}").cast("bigint").alias("both_right"),
                F.col(f"rw{t}").cast("bigint").alias("only_a"),
                F.col(f"wr{t}").cast("bigint").alias("only_b"),
                F.col(f"ww{t}").cast("bigint").alias("neither"),
            )
            for a, b, t in pairs
        ]
    )
    long = counts.select(F.inline(rows))
    disc = (F.col("only_a") + F.col("only_b")).cast("double")
    chi2 = F.when(disc > 0, F.pow(F.abs(F.col("only_a") - F.col("only_b")) - 1.0, 2) / disc)
    with_chi = long.withColumn("chi2", chi2)
    p = F.coalesce(chi2_sf_1dof(F.col("chi2")), F.lit(1.0))
    with_p = with_chi.withColumn("p_value", p)
    pv = F.col("p_value")
    sig = (
        F.when(pv < 0.001, "***").when(pv < 0.01, "**").when(pv < 0.05, "*").otherwise("n.s.")
    )
    return with_p.withColumn("sig", sig)


def feature_importance(
    loadings: DataFrame, component_importance: DataFrame, feature_order: list[str]
) -> DataFrame:
    """Back-project component importances onto input features.

    importance(f) = sum over components c of |loading(f, c)| * importance(c),
    not normalized; rank 1 is the largest, ties by ``feature_order``.
    ``loadings`` is (feature, component, loading); ``component_importance``
    is (component, importance).
    """
    joined = loadings.join(component_importance, "component")
    summed = joined.groupBy("feature").agg(
        F.sum(F.abs(F.col("loading")) * F.col("importance")).alias("importance")
    )
    pos = F.array_position(F.array(*[F.lit(c) for c in feature_order]), F.col("feature"))
    # One row per input feature: a small table.
    w = Window.partitionBy().orderBy(F.desc("importance"), pos)
    return summed.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))
