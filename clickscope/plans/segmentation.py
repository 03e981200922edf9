"""Jobs over the feature table: diagnostics, reduction and visitor segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import clustering, diagnostics, features, reduction, sampling
from clickscope.plans.events import user_feature_table
from clickscope.runtime import materialize, stored, tasks_for, work_path
from clickscope.sources import write_csv

SCAN_SAMPLE = 50_000
SCAN_KS = range(2, 9)
SCAN_RESTARTS = 5
FINAL_RESTARTS = 10


def model_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.model_features(user_feature_table(spark, base_dir))


@dataclass
class Reduced:
    features: DataFrame  # user features, checkpointed
    projected: DataFrame  # visitorid, pca, purchased; checkpointed
    scaler: reduction.Scaler
    pca: reduction.PCAModel


def reduce_visitors(spark: SparkSession, base_dir: str, leak_free: bool = False) -> Reduced:
    """Feature table plus standardized PCA vectors of the 23 model inputs.

    By default the inputs are those of the feature table, three of which
    encode the purchase (so model scores are inflated); ``leak_free`` builds
    them from each visitor's non-purchase rows instead.
    """
    from clickscope.plans.events import clean_table

    if leak_free:
        clean = clean_table(spark, base_dir)
        feats = materialize(features.user_features(clean, tasks=tasks_for(clean)))
        inputs = materialize(features.leak_free_features(clean))
    else:
        feats = user_feature_table(spark, base_dir)
        inputs = features.model_features(feats)
    projected, scaler, model = reduction.reduce_dimensions(inputs)
    return Reduced(feats, materialize(projected), scaler, model)


def feature_null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.feature_null_check(model_feature_table(spark, base_dir))


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.feature_summary(model_feature_table(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.correlation_matrix(model_feature_table(spark, base_dir))


def high_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.high_correlations(correlation_matrix(spark, base_dir))


def vif(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.vif(model_feature_table(spark, base_dir))


def validate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.validate_features(model_feature_table(spark, base_dir))


def approx_feature_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.approx_feature_quartiles(model_feature_table(spark, base_dir))


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    std, _ = reduction.standardize(model_feature_table(spark, base_dir))
    return std


def standardized_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(standardize(spark, base_dir))


def pca_project(spark: SparkSession, base_dir: str) -> DataFrame:
    projected, _ = reduction.pca_project(standardized_table(spark, base_dir))
    return projected


def pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    model = reduction.fit_pca(standardized_table(spark, base_dir))
    return reduction.pca_variance_table(model, spark)


def reduce_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visitors' PCA vectors; the fitted scaling and components are kept for later visitors."""
    reduced = reduce_visitors(spark, base_dir)
    stored(reduction.fit_table(reduced.scaler, reduced.pca, spark), "reduction")
    return reduced.projected


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.sample_rows(reduce_dimensions(spark, base_dir), SCAN_SAMPLE)


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """A cluster for each visitor; the centers are kept for later visitors."""
    assign, centers = clustering.kmeans_assign(reduce_dimensions(spark, base_dir), k=4, restarts=FINAL_RESTARTS)
    if centers is not None:
        stored(centers.table(spark), "cluster-centers")
    return assign


def kmeans_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.kmeans_scan(materialize(sample_rows(spark, base_dir)), SCAN_KS, SCAN_RESTARTS)


@dataclass
class Segmentation:
    segments: DataFrame  # user features + cluster + segment
    scan: DataFrame
    best_k: int
    profiles: DataFrame
    centers: clustering.KMeansResult


def segment_visitors(
    feats: DataFrame, projected: DataFrame, output_dir: str | None = None,
    sample_size: int = SCAN_SAMPLE, ks=SCAN_KS, scan_restarts: int = SCAN_RESTARTS,
    final_restarts: int = FINAL_RESTARTS,
) -> Segmentation:
    """Choose k by silhouette on a sample, fit on all rows, name and write segments.

    ``feats`` and ``projected`` should be checkpointed tables.  When
    ``output_dir`` is given the segmented features are written there as
    headed CSV without an index column.
    """
    if projected.isEmpty():
        raise ValueError("no visitors to segment")
    sample = materialize(sampling.sample_rows(projected, sample_size))
    scan = materialize(clustering.kmeans_scan(sample, ks, scan_restarts))
    best = clustering.best_k(scan).first()
    k = int(best["k"]) if best is not None else min(ks)
    result = clustering.fit_kmeans(projected, k, final_restarts)
    assigned = projected.select("visitorid", result.assign_column("pca").cast("int").alias("cluster"))
    labelled = materialize(feats.join(assigned, "visitorid"))
    profiles = clustering.cluster_profiles(labelled)
    names = clustering.name_segments(profiles)
    segments = labelled.join(F.broadcast(names), "cluster").select(
        *feats.columns, "cluster", "segment"
    )
    if output_dir is not None:
        write_csv(segments, output_dir)
    return Segmentation(segments, scan, k, profiles, result)


def segment_users(spark: SparkSession, base_dir: str) -> DataFrame:
    reduced = reduce_visitors(spark, base_dir)
    seg = segment_visitors(reduced.features, reduced.projected, work_path(spark, "segments"))
    return seg.segments
