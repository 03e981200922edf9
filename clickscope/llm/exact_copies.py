"""Exact deduplication against a persistent index of text digests.

Two texts are equal when they are identical once white space is deleted.  The
index holds one row per distinct text, bucketed and sorted by digest.  A batch of
documents is first reduced to one row per digest; a sort-merge anti-join with the
index then finds the new texts, and these are appended.  Texts that the index knows
are noted beside it, so that it can also tell the best copy over all batches.  The
index side of these joins is never shuffled.

Defined results: a null text counts as empty, and all empty texts are equal.
Within a batch the longest original text stays, on a tie the smallest
``doc_id``; a null ``doc_id`` comes last.  A text that an earlier batch brought
keeps that batch's document, also when that document comes again.  Rows that repeat
a ``doc_id`` and its text are copies of one document and carry the same verdict.  A
batch is known by its rows: one added twice counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.runtime import stored, work_path

WHITE_SPACE = " \t\n\v\f\r"
#: Batches that a whole table is added in; each is sorted and joined by itself.
BATCHES = 4


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def _order() -> Column:
    """Of equal texts, the row that comes first by this stays."""
    return F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and the original length of every text, as a stored table."""
    length = F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")
    return stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"), length), "digests")


class DigestIndex:
    """The digests of all texts seen so far, kept at ``path``.

    Opening an existing path continues that index; ``buckets`` must then be the
    number that it was created with.  Choose it so that a bucket of the full
    index, about 60 bytes a text, fits into a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint"):
        self.spark, self.buckets = spark, buckets
        name = f"digest_index_{uuid.uuid4().hex}"
        self.texts, self.repeats = f"{name}_texts", f"{name}_repeats"
        for table, folder in ((self.texts, "texts"), (self.repeats, "repeats")):
            spark.sql(
                f"CREATE TABLE {table} (digest BINARY, doc_id {id_type}, n_chars INT, n BIGINT, batch STRING) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/{folder}'"
            )

    def append(self, prints: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add a batch of :func:`fingerprints`.

        Returns its distinct texts and those of them that earlier batches brought, the latter
        with the indexed document as ``keep_id``.
        """
        marks = F.xxhash64("doc_id", "digest").cast("decimal(38,0)")
        batch = prints.agg(F.concat_ws("/", F.count("*"), F.sum(marks))).first()[0]
        groups = prints.groupBy("digest").agg(F.min(_order()).alias("best"), F.count("*").alias("n"))
        groups = groups.select("digest", F.col("best.id").alias("doc_id"), (-F.col("best.shorter")).alias("n_chars"), "n", F.lit(batch).alias("batch"))
        groups = stored(groups, "digest-groups")
        index = self.spark.table(self.texts).hint("merge")
        # What a stopped run of the same batch left in the index is not an earlier text.
        earlier = index.where(F.col("batch") != batch).select("digest", F.col("doc_id").alias("keep_id"))
        known = stored(groups.join(earlier, "digest"), "known-texts")
        new = groups.join(index, "digest", "left_anti")
        for rows, table in ((known.drop("keep_id"), self.repeats), (new, self.texts)):
            rows.repartition(self.buckets, "digest").write.insertInto(table)
        return groups, known

    def add(self, docs: DataFrame) -> DataFrame:
        """Judge a batch by the index and append its new texts.

        Returns ``doc_id``, ``digest``, ``keep_id`` (the document that stands for
        the text), ``group_size`` (rows of the batch with that text, and the
        indexed document if it isn't among them) and ``kept``.
        """
        prints = fingerprints(docs)
        groups, known = self.append(prints)
        # The indexed document may be in the batch again.
        named = known.select(F.col("digest").alias("text"), "keep_id")
        same = (F.col("digest") == F.col("text")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        again = prints.join(named, same, "left_semi")
        sized = known.join(again.select("digest", F.lit(0).alias("more")).distinct(), "digest", "left")
        sized = sized.select("digest", "keep_id", (F.col("n") + F.coalesce("more", F.lit(1))).alias("size"))
        # Texts that one row holds alone need no look-up.
        repeated = groups.where("n > 1").join(known, "digest", "left_anti")
        repeated = repeated.select("digest", F.col("doc_id").alias("keep_id"), F.col("n").alias("size"))
        return _judged(prints, sized.unionByName(repeated))

    def copies(self) -> DataFrame:
        """Texts with several rows over all batches: ``digest``, ``keep_id`` of the best one, ``size``."""
        later = self.spark.table(self.repeats).dropDuplicates(["digest", "batch"]).groupBy("digest")
        later = later.agg(F.min(_order()).alias("later"), F.sum("n").alias("more"))
        texts = self.spark.table(self.texts).select("digest", _order().alias("first"), "n").hint("merge")
        size = F.col("n") + F.coalesce("more", F.lit(0))
        best = F.least("first", "later")["id"].alias("keep_id")
        return texts.join(later, "digest", "left").select("digest", best, size.alias("size")).where("size > 1")

    def close(self) -> None:
        """Forget the index's names in the catalog; its files stay."""
        for table in (self.texts, self.repeats):
            self.spark.sql(f"DROP TABLE {table}")


def _judged(prints: DataFrame, copies: DataFrame) -> DataFrame:
    copy = F.col("size").isNotNull()
    return prints.join(stored(copies, "text-verdicts"), "digest", "left").select(
        "doc_id",
        "digest",
        F.when(copy, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (~copy | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
    )


def exact_copies(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Judge all documents of a table by one another, with an index of their own.

    The table is added in ``batches``, and the verdicts are read from the full index, so
    they don't depend on the cut.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, work_path(spark, "digest-index"), buckets, docs.schema["doc_id"].dataType.simpleString())
    prints = fingerprints(docs)
    for batch in range(batches):
        index.append(prints.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    judged = _judged(prints, index.copies())
    index.close()
    return judged
