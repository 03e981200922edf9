"""clickscope: visitor analytics for a web shop's click log, built on Spark.

The package turns a raw click log into clean events, per-visitor behaviour
features, diagnostics, principal components, named visitor segments and a
comparison of purchase-propensity models.  Every public function takes and
returns Spark DataFrames; fitted steps use Spark MLlib or plain Spark jobs.

Subpackages
-----------
sources    readers for the click log, item snapshots and category tree; sinks
functions  column expressions shared by many operators (time, hashing, stats)
operators  the DataFrame-in, DataFrame-out building blocks
plans      multi-step jobs composed from operators (segmentation, prediction,
           end-to-end run, incremental feature upkeep)
streaming  Structured Streaming versions of the cleaning and counting jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
