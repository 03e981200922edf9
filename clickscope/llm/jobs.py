"""Jobs over the tables of a data folder, one for each operator.

Every job takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet`` whole.
Where a result names texts by SHA-256 digests, two runs can be compared without
moving the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import chat_format, secret_scan
from clickscope.llm.byte_bpe import ByteBpe
from clickscope.llm.exact_copies import exact_copies
from clickscope.llm.harmonic_packing import pack_harmonically
from clickscope.llm.packing import pack_documents
from clickscope.llm.repeated_bytes import remove_repeats
from clickscope.llm.shards import assign_shards
from clickscope.llm.similar_texts import similar_texts
from clickscope.llm.templates import contaminated
from clickscope.llm.toxic_spans import THRESHOLD, SpanModel, fit_toxicity, score_toxicity

#: Labelled documents of this remainder are kept from training, to measure accuracy on.
_FOLDS, _HELD_OUT = 4, 2


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences of token ids."""
    return pack_documents(load(spark, folder, "documents"), ByteBpe(spark))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(load(spark, folder, "documents"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return similar_texts(load(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, as they are or with other values."""
    return contaminated(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    docs = load(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans("text").alias("found"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what is read back from them."""
    chats = chat_format.format_chats(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    read = chats.select(
        "conv_id",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("formatted"), F.col("loss")).alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "attachment_tokens",
    )


def held_out() -> F.Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS == _HELD_OUT


def fit_document_toxicity(spark: SparkSession, folder: str) -> SpanModel:
    """The toxicity model of the folder's training labels."""
    return fit_toxicity(load(spark, folder, "documents"), load(spark, folder, "labels").where(~held_out()))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with the offending offsets."""
    model = fit_document_toxicity(spark, folder)
    scored = score_toxicity(load(spark, folder, "documents"), model)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "spans")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    found = exact_copies(load(spark, folder, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select("doc_id", "keep_id", "group_size", "kept", digest)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    found = remove_repeats(load(spark, folder, "documents").select("doc_id", "text"))
    span_bytes = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        span_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents' ids, and of the bytes decoded from them."""
    bpe = ByteBpe(spark)
    encoded = load(spark, folder, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def pack_by_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in harmonically packed sequences, with a checksum of its ids."""
    packed = pack_harmonically(load(spark, folder, "documents"))
    pieces = F.arrays_zip("doc_ids", "starts", "lengths", "offsets", "doc_tokens")
    listed = F.transform(
        pieces,
        lambda p: F.struct(
            p["doc_ids"].alias("doc_id"),
            p["starts"].alias("start"),
            p["lengths"].cast("long").alias("length"),
            F.crc32(F.substring("ids", 4 * p["offsets"] + 1, 4 * p["lengths"])).alias("ids_crc32"),
            p["doc_tokens"].alias("doc_tokens"),
            F.col("sequence_id"),
            p["offsets"].cast("long").alias("offset"),
        ),
    )
    return packed.select(F.inline(listed))
