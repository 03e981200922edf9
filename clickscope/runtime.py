"""Session-level helpers: durable materialization and shared work folders.

Iterative steps (k-means restarts, model fits, SMOTE) re-read their input many
times.  ``materialize`` cuts the lineage by writing a reliable checkpoint into
the folder that the cluster names in ``spark.checkpoint.dir``, so a lost
executor costs a re-read, not a recomputation of the whole upstream plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _local_fallback(spark: SparkSession) -> str | None:
    """A scratch folder, only for single-machine (local master) sessions."""
    if not spark.sparkContext.master.startswith("local"):
        return None
    folder = tempfile.mkdtemp(prefix="clickscope-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the configured checkpoint folder.

    Raises when no folder is configured on a cluster: jobs must not fall back
    to a machine-local temporary folder there.  A local-master session without
    a setting gets a scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or _local_fallback(spark)
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eager) and return the truncated DataFrame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark) or _local_fallback(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job tables"
        )
    return f"{base.rstrip('/')}/clickscope/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return it as read from there.

    Cuts the lineage like a checkpoint, but compressed and by column, so later
    steps read only the columns that they use.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that a task sorts at a time, which takes about 500 bytes for each.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks a stored table's rows should be dealt out to, at least one for each core.

    By default Spark sizes tasks by compressed bytes, of which an event has few.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows_per_task))


BROADCAST_MAX_ROWS = 100_000


def join_bounded(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join, broadcasting ``small`` only when a count proves it within ``max_rows``.

    Beyond the bound the join is planned normally (shuffle join, with
    adaptive execution free to re-plan it).  ``small`` should be cheap to
    count -- a materialized or already aggregated table.
    """
    from pyspark.sql import functions as F

    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
