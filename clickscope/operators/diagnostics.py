"""Diagnostics of the model inputs: nulls, distributions, correlation, VIF.

All statistics are single distributed passes over the feature table.  Only
d x d moment matrices (d = number of features) reach the driver, where the
VIF regressions are solved; those matrices do not grow with the rows.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.features import MODEL_INPUTS

CORRELATION_THRESHOLD = 0.85
VIF_FLAG = 10.0
VIF_EPS = 1e-10


def check_feature_list(df: DataFrame, cols) -> list[str]:
    """Fail on an empty list or a name the table lacks (exact, case-sensitive)."""
    cols = list(cols) if cols is not None else []
    if not cols:
        raise ValueError("the feature list is empty")
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown feature column(s): {', '.join(missing)}")
    return cols


def _is_fractional(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def _bad_cell(df: DataFrame, col: str):
    c = F.col(col)
    return c.isNull() | F.isnan(c) if _is_fractional(df, col) else c.isNull()


def feature_null_check(features: DataFrame, cols=None) -> DataFrame:
    """Null or NaN cells per listed feature, in list order; warns on any."""
    cols = check_feature_list(features, MODEL_INPUTS if cols is None else cols)
    counts = features.agg(
        *[F.count_if(_bad_cell(features, c)).cast("bigint").alias(c) for c in cols]
    )
    row = counts.first()
    bad = {c: row[c] for c in cols if row[c]}
    if bad:
        warnings.warn(f"null or NaN cells found: {bad}", stacklevel=2)
    spark = features.sparkSession
    return spark.createDataFrame(
        [(c, int(row[c])) for c in cols], "feature string, bad_cells bigint"
    )


def _long(features: DataFrame, cols: list[str]) -> DataFrame:
    wide = features.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot([], cols, "feature", "value")


def _order_by_list(df: DataFrame, cols: list[str], col: str = "feature") -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col(col))
    return df.orderBy(pos)


def exact_quantiles(long: DataFrame, probs, accuracy: int = 10_000) -> DataFrame:
    """Exact, linearly interpolated quantiles per group of a (feature, value) table.

    For a group of n values the quantile p sits at 0-based position
    p * (n - 1), between the order statistics at ranks floor and ceil of
    it.  Each needed rank is bracketed by a mergeable quantile sketch
    (rank error at most n / ``accuracy``); values below the bracket are only
    counted, and the distinct values inside it -- a small share of the
    table -- are ranked exactly with a window per (feature, rank).  No task
    ever holds a whole feature.  Returns (feature, q) with q in ``probs`` order.
    """
    probs = list(probs)
    values = long.where(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # The sketch's rank error is at most n / accuracy, so for a group larger
    # than 4 * accuracy the values at p +/- 3 / accuracy bracket both ranks
    # next to position p * (n - 1); a smaller group is ranked whole.
    margin = 3.0 / accuracy
    levels = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
    sketch = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(*[F.lit(x) for x in levels]), accuracy).alias("cuts"),
    ).collect()
    targets = []
    for row in sketch:
        n, cuts = int(row["n"]), dict(zip(levels, row["cuts"]))
        small = n <= 4 * accuracy
        for i, p in enumerate(probs):
            pos = p * (n - 1)
            lo = -np.inf if small or p - margin <= 0 else float(cuts[min(1.0, max(0.0, p - margin))])
            hi = np.inf if small or p + margin >= 1 else float(cuts[min(1.0, max(0.0, p + margin))])
            for rank in sorted({int(pos // 1), min(n - 1, int(pos // 1) + 1)}):
                targets.append((row["feature"], i, float(pos), rank, lo, hi))
    spark = long.sparkSession
    # One row per (feature, probability, rank): bounded by features x probs x 2.
    tgt = spark.createDataFrame(
        targets, "feature string, qi int, pos double, rank bigint, lo double, hi double"
    )
    joined = counts.join(F.broadcast(tgt), "feature")
    below = (
        joined.where(F.col("value") < F.col("lo"))
        .groupBy("feature", "qi", "rank")
        .agg(F.sum("cnt").alias("below"))
    )
    inside = joined.where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
    running = Window.partitionBy("feature", "qi", "rank").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        inside.join(below, ["feature", "qi", "rank"], "left")
        .withColumn("upto", F.coalesce(F.col("below"), F.lit(0)) + F.sum("cnt").over(running))
        .where(F.col("upto") > F.col("rank"))
        .groupBy("feature", "qi", "rank")
        .agg(F.min("value").alias("v"), F.first("pos").alias("pos"))
    )
    per_q = ranked.groupBy("feature", "qi").agg(
        F.min_by("v", "rank").alias("v_lo"),
        F.max_by("v", "rank").alias("v_hi"),
        F.min("rank").alias("r_lo"),
        F.first("pos").alias("pos"),
    )
    value = F.col("v_lo") + (F.col("pos") - F.col("r_lo")) * (F.col("v_hi") - F.col("v_lo"))
    return per_q.groupBy("feature").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("qi"), value.alias("x")))), lambda e: e["x"]
        ).alias("q")
    )


def feature_summary(features: DataFrame, cols=None) -> DataFrame:
    """count, mean, std (sample), min, exact interpolated quartiles, max per feature.

    The features are unpivoted so each feature's moments combine in their own
    group; quartiles come from :func:`exact_quantiles`.
    """
    cols = check_feature_list(features, MODEL_INPUTS if cols is None else cols)
    long = _long(features, cols)
    stats = long.groupBy("feature").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, [0.25, 0.5, 0.75])
    out = stats.join(quart, "feature", "left").select(
        "feature",
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "max",
    )
    return _order_by_list(out, cols)


def _correlations(features: DataFrame, cols: list[str]):
    """Pearson correlation matrix and per-column variance in two vector passes.

    MLlib's ``Correlation`` tree-aggregates one d x d Gramian over the
    rows; only that d x d result reaches the driver.  Correlations with a
    constant column are undefined and come back as NaN (null here).
    """
    vec = features.select(
        array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])).alias("v")
    )
    var = vec.select(Summarizer.variance(F.col("v")).alias("var")).first()["var"].toArray()
    if len(cols) == 1:
        corr = np.array([[1.0]])
    else:
        corr = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    live = var > 0
    corr = np.where(np.outer(live, live), corr, np.nan)
    return corr, var, live


def correlation_matrix(features: DataFrame, cols=None) -> DataFrame:
    """Pearson r for every ordered pair, diagonal included; null for a constant column."""
    cols = check_feature_list(features, MODEL_INPUTS if cols is None else cols)
    corr, _, live = _correlations(features, cols)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = 1.0 if live[i] else None
            else:
                lo, hi = min(i, j), max(i, j)
                v = corr[lo, hi]
                r = None if np.isnan(v) else float(v)
            rows.append((a, b, r))
    return features.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, r double")


def high_correlations(
    corr: DataFrame, cols=None, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Pairs a before b (column order) with |r| > threshold; r rounded to 3 after the test."""
    cols = list(MODEL_INPUTS if cols is None else cols)
    order = F.array(*[F.lit(c) for c in cols])
    pa = F.array_position(order, F.col("feature_a"))
    pb = F.array_position(order, F.col("feature_b"))
    picked = corr.where((pa > 0) & (pb > 0) & (pa < pb) & (F.abs(F.col("r")) > threshold))
    return picked.orderBy(F.desc(F.abs(F.col("r"))), pa, pb).select(
        "feature_a", "feature_b", F.round(F.col("r"), 3).alias("r")
    )


def vif_values(corr_all: np.ndarray, live_mask: np.ndarray) -> np.ndarray:
    """VIF of every column from the correlation matrix.

    For each feature, the least-squares fit with intercept on all others is
    solved on the correlation matrix of the non-constant columns; R2 is
    clamped to [0, 1] and a constant column gets R2 = 1.
    """
    d = corr_all.shape[0]
    live = np.where(live_mask)[0]
    r2 = np.ones(d)
    if live.size:
        corr = np.nan_to_num(corr_all[np.ix_(live, live)])
        np.fill_diagonal(corr, 1.0)
        for pos, j in enumerate(live):
            others = [k for k in range(live.size) if k != pos]
            if not others:
                r2[j] = 0.0
                continue
            a = corr[np.ix_(others, others)]
            b = corr[others, pos]
            beta, *_ = np.linalg.lstsq(a, b, rcond=None)
            r2[j] = float(np.clip(b @ beta, 0.0, 1.0))
    return 1.0 / (1.0 - r2 + VIF_EPS)


def vif(features: DataFrame, cols=None) -> DataFrame:
    """Variance inflation factor per feature, largest first; flagged above 10.

    Skips with a warning (empty result) below two features.
    """
    cols = check_feature_list(features, MODEL_INPUTS if cols is None else cols)
    spark = features.sparkSession
    schema = "feature string, vif double, flagged boolean"
    if len(cols) < 2:
        warnings.warn("VIF needs at least two features; skipped", stacklevel=2)
        return spark.createDataFrame([], schema)
    corr, _, live = _correlations(features, cols)
    values = vif_values(corr, live)
    rows = [(c, float(v), bool(v > VIF_FLAG)) for c, v in zip(cols, values)]
    order = sorted(range(len(cols)), key=lambda i: (-rows[i][1], i))
    return spark.createDataFrame([rows[i] for i in order], schema)


def validate_features(features: DataFrame, cols=None) -> DataFrame:
    """Per feature: nulls, summary statistics, strongest |r| with another input, VIF.

    Fails on an empty or unknown list and warns on null cells; correlation
    and VIF are null below two features.  High-correlation pairs are listed
    by :func:`high_correlations`.
    """
    cols = check_feature_list(features, MODEL_INPUTS if cols is None else cols)
    spark = features.sparkSession
    nulls = feature_null_check(features, cols).withColumnRenamed("bad_cells", "nulls")
    summary = feature_summary(features, cols)
    if len(cols) >= 2:
        corr, _, live = _correlations(features, cols)
        vifs = vif_values(corr, live)
        extra = []
        for i, c in enumerate(cols):
            rs = [
                abs(float(corr[min(i, j), max(i, j)]))
                for j in range(len(cols))
                if j != i and live[i] and live[j]
            ]
            extra.append((c, float(max(rs)) if rs else None, float(vifs[i]), bool(vifs[i] > VIF_FLAG)))
    else:
        warnings.warn("correlation and VIF need at least two features; skipped", stacklevel=2)
        extra = [(c, None, None, None) for c in cols]
    extra_df = spark.createDataFrame(
        extra, "feature string, max_abs_r double, vif double, vif_flag boolean"
    )
    out = nulls.join(summary, "feature").join(extra_df, "feature")
    out = out.select(
        "feature", "nulls", "count", "mean", "std", "min", "q1", "median", "q3", "max",
        "max_abs_r", "vif", "vif_flag",
    )
    return _order_by_list(out, cols)


def approx_feature_quartiles(
    features: DataFrame, cols=None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles per feature with Spark's mergeable quantile sketch.

    ``percentile_approx`` with ``accuracy`` a gives a rank error of at most
    n / a (0.01 % of n at the default), using bounded memory per feature.
    """
    cols = check_feature_list(features, MODEL_INPUTS if cols is None else cols)
    long = _long(features, cols)
    q = long.groupBy("feature").agg(
        F.percentile_approx(
            "value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy
        ).alias("q")
    )
    out = q.select(
        "feature", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    return _order_by_list(out, cols)


# Reference SQL (DuckDB) over ``shop_events``, built on the user-features SQL.


def _with_features() -> str:
    from clickscope.operators.features import USER_FEATURES_SQL

    return "WITH uf AS (" + USER_FEATURES_SQL + ")"


def _long_sql() -> str:
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_INPUTS)
    return f""",
wide AS (SELECT visitorid, {cols} FROM uf),
long AS (UNPIVOT wide ON {", ".join(MODEL_INPUTS)} INTO NAME feature VALUE value),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(MODEL_INPUTS))})
        AS t(feature, ord))
"""


FEATURE_NULL_CHECK_SQL = _with_features() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"
    f" AS BIGINT) AS bad_cells FROM uf"
    for c in MODEL_INPUTS
)

FEATURE_SUMMARY_SQL = _with_features() + _long_sql() + """
SELECT l.feature, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
  stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long l GROUP BY l.feature
"""

_CORR_SQL = """,
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b,
    covar_pop(a.value, b.value) AS c, stddev_pop(a.value) AS sa, stddev_pop(b.value) AS sb
  FROM long a JOIN long b ON a.visitorid = b.visitorid GROUP BY ALL),
corr AS (
  SELECT feature_a, feature_b,
    CASE WHEN feature_a = feature_b THEN CASE WHEN sa > 0 THEN 1.0 END
         WHEN sa > 0 AND sb > 0 THEN c / (sa * sb) END AS r
  FROM pairs)
"""

CORRELATION_MATRIX_SQL = _with_features() + _long_sql() + _CORR_SQL + """
SELECT feature_a, feature_b, r FROM corr
"""

HIGH_CORRELATIONS_SQL = _with_features() + _long_sql() + _CORR_SQL + """
SELECT c.feature_a, c.feature_b, round(c.r, 3) AS r
FROM corr c JOIN pos pa ON pa.feature = c.feature_a JOIN pos pb ON pb.feature = c.feature_b
WHERE pa.ord < pb.ord AND abs(c.r) > 0.85
ORDER BY abs(c.r) DESC, pa.ord, pb.ord
"""
