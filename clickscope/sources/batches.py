"""Tables that grow by batches, each batch applied once.

A ``BatchTable`` never rewrites itself for a batch.  Each batch adds a folder with
its own rows, and ``merge`` makes one table of the rows of any batches: sums, latest
values, joined sessions.  Once ``FAN_IN`` folders of one width have piled up, they are
merged into one of the next width.  So a row is written once for every factor of
``FAN_IN`` in the number of batches, and a reader opens fewer than ``FAN_IN`` folders
of each width.

A ``BatchLog`` says which batches count.  A batch is marked after all its tables are
written; one that stopped half-way leaves folders that nothing reads and that the same
batch overwrites when it comes again.  Batches that were waiting may be written and marked
together; they then share a folder, which has the name of the last of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.timecols import DAY_MS

FAN_IN = 16
#: Days that the rows of a batch may name before their times count as a single span.
MOST_DAYS = 10_000


class BatchLog:
    """Applied-batch markers in ``<root>/_applied/<place>-<id>``; a marker is written last.

    Batches applied together have one marker with all their ids.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def together(self) -> list[list[int]]:
        """The batches in the order of their application, those applied together in a list."""
        fs, jvm = self._fs()
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_applied")
        if not fs.exists(marks):
            return []
        return [[int(i) for i in name.split("-")[1:]] for name in sorted(s.getPath().getName() for s in fs.listStatus(marks))]

    def applied(self) -> list[int]:
        """The batches in the order of their application."""
        return [i for ids in self.together() for i in ids]

    def folders(self) -> list[int]:
        """The last of the batches that each step applied, which names its folder."""
        return [ids[-1] for ids in self.together()]

    def mark(self, *batch_ids: int) -> None:
        fs, jvm = self._fs()
        name = "-".join([f"{len(self.together()):010d}", *map(str, batch_ids)])
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.root}/_applied/{name}"), True).close()


class BatchTable:
    """The rows of a log's applied batches, merged.

    ``merge`` takes rows with the columns of ``schema`` and returns such rows.  It must
    give the same result however the batches are grouped when they are merged.
    """

    def __init__(self, log: BatchLog, name: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.log, self.root, self.schema, self.merge = log, f"{log.root}/{name}", schema, merge

    def _load(self, *folders: str) -> DataFrame:
        return self.log.spark.read.schema(self.schema).parquet(*(f"{self.root}/{f}" for f in folders))

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema)).write.mode("overwrite").parquet(f"{self.root}/{folder}")

    def read(self) -> DataFrame:
        """The table after all batches applied so far."""
        done = self.log.folders()
        if not done:
            return self.log.spark.createDataFrame([], self.schema)
        width = 1
        while width * FAN_IN <= len(done):
            width *= FAN_IN
        folders, at = [], 0
        while at < len(done):
            if at + width > len(done):
                width //= FAN_IN
                continue
            at += width
            folders.append(f"{width}/{done[at - 1]}")
        return self.merge(self._load(*folders))

    def read_where(self, some: Column) -> DataFrame:
        """The table that ``some`` of the rows make, as the batches brought them."""
        folders = [f"1/{i}" for i in self.log.folders()]
        return self.merge(self._load(*folders).where(some)) if folders else self.read()

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Add a batch's rows, which count once the log marks the batch; returns them as stored."""
        self._save(rows, f"1/{batch_id}")
        done = [*self.log.folders(), batch_id]
        width = 1
        while len(done) % (width * FAN_IN) == 0:
            ends = range(len(done) - width * (FAN_IN - 1), len(done) + 1, width)
            merged = self.merge(self._load(*(f"{width}/{done[end - 1]}" for end in ends)))
            width *= FAN_IN
            self._save(merged, f"{width}/{batch_id}")
        return self._load(f"1/{batch_id}")

    def apply(self, batch_id: int, rows: Callable[[], DataFrame]) -> None:
        """Write and mark a batch of a log with this one table, unless it was applied before."""
        if batch_id not in self.log.applied():
            self.write(batch_id, rows())
            self.log.mark(batch_id)


def spans_of_time(rows: DataFrame, most: int = 16) -> list[tuple[int, int]]:
    """At most ``most`` spans that hold each ``timestamp`` of ``rows``, apart at the longest breaks.

    A clock that was reset puts a few rows decades before the others.  One span from the
    first to the last row would then hold nearly all rows of a table.
    """
    at = F.col("timestamp")
    days = rows.where(at.isNotNull()).groupBy(F.floor(at / DAY_MS)).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    # One row per calendar day; times that name more days than a log can have are one span.
    found = sorted(map(tuple, days.take(MOST_DAYS + 1)))
    if len(found) > MOST_DAYS:
        return [tuple(rows.agg(F.min(at), F.max(at)).first())]
    found = [(first, last) for _, first, last in found]
    breaks = [i for i in range(1, len(found)) if found[i][0] - found[i - 1][1] > DAY_MS]
    breaks = sorted(sorted(breaks, key=lambda i: found[i - 1][1] - found[i][0])[: most - 1])
    return [(found[i][0], found[j - 1][1]) for i, j in zip([0, *breaks], [*breaks, len(found)]) if found]


def unseen(rows: DataFrame, before: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``before`` doesn't hold; nulls are equal.

    Both have a ``timestamp``.  A repeat has the same time, so only the earlier rows of
    the same spans of time are read.  Columns that ``before`` lacks don't tell rows apart;
    of repeats, the least value is kept.
    """
    at, extra = F.col("timestamp"), [c for c in rows.columns if c not in before.columns]
    near = before.where(reduce(Column.__or__, (at.between(*span) for span in spans_of_time(rows)), at.isNull()))
    both = rows.withColumn("_new", F.lit(True)).unionByName(near.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    kept = both.groupBy(*before.columns).agg(F.every("_new").alias("_new"), *(F.min(c).alias(c) for c in extra))
    return kept.where("_new").select(*rows.columns)
