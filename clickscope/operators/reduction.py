"""Standardization and principal components of the model inputs.

Both fits need only small sufficient statistics: per-feature mean and
population deviation, then the d x d covariance of the standardized inputs.
Those are computed in one aggregate pass each; the eigen-decomposition of
the d x d matrix runs on the driver, and projection is a plain column
expression (a dot product per component) that stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.operators.features import MODEL_INPUTS

DEFAULT_VARIANCE_SHARE = 0.90


@dataclass
class Scaler:
    """Fitted standardization: (x - mean) / population std, 0 for a constant input."""

    columns: list[str]
    means: list[float]
    stds: list[float]

    def array_column(self) -> Column:
        parts = []
        for c, m, s in zip(self.columns, self.means, self.stds):
            x = F.col(c).cast("double")
            parts.append((x - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0))
        return F.array(*parts)

    def transform(self, df: DataFrame, key: str = "visitorid", label: str = "purchased") -> DataFrame:
        return df.select(key, self.array_column().alias("features"), label)


def fit_scaler(df: DataFrame, cols=None) -> Scaler:
    cols = list(MODEL_INPUTS if cols is None else cols)
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
    stds = [float(row[f"s{i}"] or 0.0) for i in range(len(cols))]
    return Scaler(cols, means, stds)


def standardize(df: DataFrame, cols=None, key: str = "visitorid", label: str = "purchased"):
    """Standardized ``features`` array per row; returns (DataFrame, Scaler)."""
    scaler = fit_scaler(df, cols)
    return scaler.transform(df, key, label), scaler


@dataclass
class PCAModel:
    """Unit eigenvectors of the covariance, by decreasing eigenvalue.

    Each component is signed so that its entry of largest absolute value is
    positive.  ``kept`` is the smallest count whose cumulative variance share
    is strictly above the requested share.
    """

    components: np.ndarray  # (d, d), one component per row
    ratios: np.ndarray  # (d,)
    kept: int

    def projection(self, vec: str = "features") -> Column:
        x = F.col(vec)
        comps = []
        for k in range(self.kept):
            terms = [x[j] * F.lit(float(w)) for j, w in enumerate(self.components[k]) if w != 0.0]
            comps.append(sum(terms[1:], terms[0]) if terms else F.lit(0.0))
        return F.array(*comps)

    def transform(
        self, df: DataFrame, vec: str = "features", key: str = "visitorid", label: str = "purchased"
    ) -> DataFrame:
        return df.select(key, self.projection(vec).alias("pca"), label)


def _check_share(variance_share: float) -> None:
    if not 0.0 < variance_share < 1.0:
        raise ValueError("the variance share must lie strictly between 0 and 1")


def covariance_of_array(df: DataFrame, vec: str, dims: int) -> np.ndarray:
    """Sample covariance of an array column's first ``dims`` entries.

    Two vectorised passes: ``Summarizer`` variances and MLlib's tree-
    aggregated correlation matrix; only the d x d result reaches the driver.
    (Population and sample scaling differ by a constant factor, which leaves
    eigenvectors and variance shares unchanged.)
    """
    v = df.select(array_to_vector(F.slice(F.col(vec), 1, dims)).alias("v"))
    var = v.select(Summarizer.variance(F.col("v")).alias("var")).first()["var"].toArray()
    sd = np.sqrt(np.clip(var, 0.0, None))
    if dims == 1:
        return np.array([[var[0]]])
    corr = np.nan_to_num(Correlation.corr(v, "v", "pearson").first()[0].toArray())
    live = sd > 0
    corr = np.where(np.outer(live, live), corr, 0.0)
    cov = corr * np.outer(sd, sd)
    np.fill_diagonal(cov, np.where(live, var, 0.0))
    return cov


def fit_pca(
    df: DataFrame, vec: str = "features", dims: int | None = None,
    variance_share: float = DEFAULT_VARIANCE_SHARE,
) -> PCAModel:
    _check_share(variance_share)
    if dims is None:
        dims = int(df.select(F.size(vec)).first()[0])
    cov = covariance_of_array(df, vec, dims)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    comps = vecs[:, order].T.copy()
    for k in range(comps.shape[0]):
        if comps[k, int(np.argmax(np.abs(comps[k])))] < 0:
            comps[k] = -comps[k]
    total = vals.sum()
    ratios = vals / total if total > 0 else np.zeros_like(vals)
    cum = np.cumsum(ratios)
    above = np.where(cum > variance_share)[0]
    kept = int(above[0]) + 1 if above.size else len(ratios)
    return PCAModel(comps, ratios, kept)


def pca_project(
    standardized: DataFrame, variance_share: float = DEFAULT_VARIANCE_SHARE, vec: str = "features"
):
    """Project onto the fewest components keeping more than ``variance_share``.

    Returns (DataFrame of visitorid, pca, purchased; the fitted PCAModel).
    """
    model = fit_pca(standardized, vec, variance_share=variance_share)
    return model.transform(standardized, vec), model


def pca_variance_table(model: PCAModel, spark) -> DataFrame:
    """(component, ratio, cumulative) for the kept components."""
    cum = np.cumsum(model.ratios)
    rows = [(k + 1, float(model.ratios[k]), float(cum[k])) for k in range(model.kept)]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def loadings_table(model: PCAModel, cols, spark) -> DataFrame:
    """(feature, component, loading) for the kept components (component from 1)."""
    cols = list(cols)
    rows = [
        (c, k + 1, float(model.components[k, j]))
        for k in range(model.kept)
        for j, c in enumerate(cols)
    ]
    return spark.createDataFrame(rows, "feature string, component int, loading double")


FIT_SCHEMA = "place int, feature string, mean double, std double, component array<double>, ratio double, kept boolean"


def fit_table(scaler: Scaler, model: PCAModel, spark) -> DataFrame:
    """A fitted reduction as a table, one row per input and component, to apply to later visitors."""
    rows = [
        (i, c, m, s, [float(v) for v in model.components[i]], float(model.ratios[i]), i < model.kept)
        for i, (c, m, s) in enumerate(zip(scaler.columns, scaler.means, scaler.stds))
    ]
    return spark.createDataFrame(rows, FIT_SCHEMA).coalesce(1)


def load_fit(table: DataFrame) -> tuple[Scaler, PCAModel]:
    """What :func:`fit_table` was made from."""
    rows = table.orderBy("place").collect()
    scaler = Scaler(*([r[name] for r in rows] for name in ("feature", "mean", "std")))
    return scaler, PCAModel(np.array([r["component"] for r in rows]), np.array([r["ratio"] for r in rows]), sum(r["kept"] for r in rows))


def reduce_dimensions(features: DataFrame, cols=None, variance_share: float = DEFAULT_VARIANCE_SHARE):
    """Standardize the inputs and project them; returns (DataFrame, Scaler, PCAModel)."""
    _check_share(variance_share)
    std, scaler = standardize(features, cols)
    projected, model = pca_project(std, variance_share)
    return projected, scaler, model


def _standardize_sql() -> str:
    from clickscope.operators.features import USER_FEATURES_SQL

    parts = ", ".join(
        f"coalesce((CAST({c} AS DOUBLE) - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0)"
        for c in MODEL_INPUTS
    )
    return (
        "WITH uf AS (" + USER_FEATURES_SQL + ")\n"
        f"SELECT visitorid, [{parts}] AS features, purchased FROM uf"
    )


# Reference SQL (DuckDB) over ``shop_events``.
STANDARDIZE_SQL = _standardize_sql()
