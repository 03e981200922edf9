"""The whole project in one job: raw click log to segments and model comparison.

A run keeps every finished step as a table in its folder and lists it in a manifest.
Started again with the same folder, it reads what is finished and goes on from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import diagnostics, features, reduction
from clickscope.plans import prediction
from clickscope.plans.events import clean_table
from clickscope.plans.segmentation import segment_visitors
from clickscope.runtime import materialize, work_path
from clickscope.sources import write_csv

MANIFEST_SCHEMA = "step string, path string"


class Run:
    """The finished steps of a run in ``folder``, each named once in the manifest."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self._listing = spark, folder.rstrip("/"), Lock()
        # Makes the manifest if there is none yet.
        spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("append").parquet(f"{self.folder}/manifest")
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.folder}/manifest").collect()
        self.finished = {r["step"]: r["path"] for r in rows}

    def _finish(self, step: str, write: Callable[[str], None]) -> str:
        if step not in self.finished:
            path = f"{self.folder}/{step}-{uuid.uuid4().hex[:12]}"
            write(path)
            entry = self.spark.createDataFrame([(step, path)], MANIFEST_SCHEMA).coalesce(1)
            with self._listing:  # Spark can't append to a folder twice at once
                entry.write.mode("append").parquet(f"{self.folder}/manifest")
            self.finished[step] = path
        return self.finished[step]

    def keep(self, step: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table of a step, made only if it isn't finished."""
        return self.spark.read.parquet(self._finish(step, lambda path: make().write.parquet(path)))

    def export(self, step: str, table: DataFrame, single_file: bool = False) -> str:
        """The folder that holds ``table`` as CSV with a header."""
        return self._finish(step, lambda path: write_csv(table, path, single_file))


@dataclass
class RunOutputs:
    results: DataFrame
    validation: DataFrame
    high_correlations: DataFrame
    segments: DataFrame
    prediction: prediction.Prediction
    segments_csv: str
    results_csv: str


def run_pipeline(spark: SparkSession, base_dir: str, folder: str | None = None, leak_free: bool = False) -> RunOutputs:
    """Clean, featurize, diagnose, reduce, segment and compare the models.

    ``folder`` is that of a new run or of one that was stopped; by default a fresh one
    below the checkpoint folder.  ``leak_free`` builds the model inputs from non-purchase
    rows.
    """
    run = Run(spark, folder or work_path(spark, "run"))
    clean = cache(lambda: clean_table(spark, base_dir))
    feats = run.keep("features", lambda: features.user_features(clean()))
    inputs = run.keep("inputs", lambda: features.leak_free_features(clean()) if leak_free else features.model_features(feats))
    reduced = cache(lambda: reduction.reduce_dimensions(inputs))
    projected = run.keep("projected", lambda: reduced()[0])
    loadings = run.keep("loadings", lambda: reduction.loadings_table(reduced()[2], features.MODEL_INPUTS, spark))

    def describe() -> tuple[DataFrame, DataFrame, DataFrame]:
        validation = run.keep("validation", lambda: diagnostics.validate_features(inputs))
        high = run.keep("high-correlations", lambda: diagnostics.high_correlations(diagnostics.correlation_matrix(inputs)))
        return validation, high, run.keep("segments", lambda: segment_visitors(feats, materialize(projected)).segments)

    # Neither needs the other, and many small clustering jobs leave room for the models.
    with ThreadPoolExecutor(2) as pool:
        described = pool.submit(describe)
        predicted = prediction.predict_conversion(spark, projected, loadings, run.keep)
        validation, high, segments = described.result()
    return RunOutputs(
        predicted.results, validation, high, segments, predicted,
        run.export("user-segments-csv", segments), run.export("model-results-csv", predicted.results, single_file=True),
    )


def run_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model comparison table of a full run."""
    return run_pipeline(spark, base_dir).results
