"""Clean a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
kept, and returns a DataFrame.  ``run`` writes each result to the shared folder
named by ``spark.checkpoint.dir`` and reads it again for the next stage, so a lost
executor never costs more than the stage at hand.

A row without a ``doc_id`` can't be named by a verdict and stays.  Rows that repeat
a ``doc_id`` share its verdict, but exact deduplication judges each by its own text
and keeps one of those that repeat both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import jobs
from clickscope.llm.byte_bpe import ByteBpe
from clickscope.llm.exact_copies import exact_copies, text_digest
from clickscope.llm.similar_texts import similar_texts
from clickscope.llm.templates import contaminated
from clickscope.llm.toxic_spans import THRESHOLD, score_toxicity
from clickscope.runtime import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    scored = score_toxicity(docs, jobs.fit_document_toxicity(spark, folder))
    return _without(docs, stored(scored.where(F.col("score") >= THRESHOLD).select("doc_id"), "toxic-documents"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    name = "text_digest"
    while name in docs.columns:  # a column of the documents stays as it is
        name += "_"
    verdicts = exact_copies(docs).withColumnRenamed("digest", name)
    copies = verdicts.where("NOT kept").select("doc_id", name).distinct()
    kept = docs.withColumn(name, text_digest(F.col("text"))).join(copies, ["doc_id", name], "left_anti")
    again = verdicts.where("kept AND group_size > 1 AND doc_id IS NOT NULL").groupBy("doc_id", name).count()
    if not again.where("count > 1").isEmpty():
        longest = F.max_by(F.struct(*docs.columns), F.coalesce(F.char_length("text"), F.lit(0)))
        named = kept.where("doc_id IS NOT NULL").groupBy("doc_id", name).agg(longest.alias("row"))
        return named.select("row.*").unionByName(kept.where("doc_id IS NULL").select(docs.columns))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the first, of each group of near-duplicates."""
    return _without(docs, similar_texts(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, contaminated(docs, jobs.load(spark, folder, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids as ``token_ids``, their number as ``n_tokens``, and ``restored``.

    ``restored`` tells whether the ids decode to the bytes of the text; a null text counts as empty.
    Columns of these names that the documents have are replaced.
    """
    bpe = ByteBpe(spark)
    encoded = docs.withColumn("token_ids", bpe.encode("text"))
    same = bpe.decode("token_ids") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("n_tokens", F.size("token_ids")).withColumn("restored", same)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
