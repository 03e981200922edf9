"""Sharding by extendible hashing.

A document's shard is named by the first bits of its hash.  A shard that exceeds
the byte limit is split on one more bit, and only that one; the others keep
their names.  The directory is built from byte counts of hash prefixes alone, all
depths of a round at once, so the texts are read once and never moved.

Defined results: a null text has no bytes.  A document above the limit has a
shard of its own.  Rows that agree in ``doc_id`` and text agree in all bits; they
share a shard while they fit into one, and else fill numbered pages of it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.runtime import stored

SHARD_BYTES = 64 * 2**20
#: Hash bits by which the counts of a round go deeper than an even split needs.
_SPARE_BITS = 5
_HASH_BITS = 64


def _prefix(bits) -> F.Column:
    """The first ``bits`` bits of the hash, as text."""
    return F.substring(F.lpad(F.bin("hash"), _HASH_BITS, "0"), 1, bits)


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``shard`` (its hash bits), ``page``, ``n_bytes`` and the ``shard_bytes``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("hash"), size.alias("n_bytes"))
    rows = stored(rows.groupBy("doc_id", "hash", "n_bytes").agg(F.count("*").alias("copies")), "document-sizes")
    left, depth, done = rows, 0, []
    while True:
        total, most = left.agg(F.sum(F.col("n_bytes") * F.col("copies")), F.count("*")).first()
        if done and not most:
            break
        deeper = min(depth + math.ceil(math.log2(max((total or 0) / shard_bytes, 1))) + _SPARE_BITS, _HASH_BITS)
        cells = left.groupBy(_prefix(deeper).alias("cell")).agg(
            F.sum(F.col("n_bytes") * F.col("copies")).alias("bytes"), F.count("*").alias("keys")
        )
        cells = stored(cells, "hash-cells")
        # Every cell counts towards all of its shorter prefixes of this round.
        buckets = cells.select("bytes", "keys", F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("bits"), "cell")
        buckets = buckets.groupBy(F.expr("substring(cell, 1, bits)").alias("shard")).agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("keys").alias("keys")
        )
        fits = buckets.where((F.col("shard_bytes") <= shard_bytes) | (F.col("keys") == 1))
        # Of the buckets that fit, a cell belongs to the one with the fewest bits.
        options = cells.select("cell", F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("bits"))
        options = options.withColumn("shard", F.expr("substring(cell, 1, bits)")).join(fits, "shard")
        directory = options.groupBy("cell").agg(F.min(F.struct("bits", "shard", "shard_bytes")).alias("to"))
        directory = stored(directory.select("cell", "to.shard", "to.shard_bytes"), "shard-directory")
        placed = left.withColumn("cell", _prefix(deeper)).join(directory, "cell", "left")
        last = deeper == _HASH_BITS
        done.append(placed if last else placed.where("shard IS NOT NULL"))
        if last:
            break
        left, depth = stored(placed.where("shard IS NULL").select(rows.columns), "oversized-buckets"), deeper
    placed = done[0]
    for part in done[1:]:
        placed = placed.unionByName(part)
    # Copies of one row are alike, so any of them may go to any page.
    a_page = F.greatest(F.floor(F.lit(shard_bytes) / F.greatest("n_bytes", F.lit(1))), F.lit(1))
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    return placed.select("doc_id", F.coalesce("shard", "cell").alias("shard"), "n_bytes", "shard_bytes", a_page.alias("a_page"), number.alias("copy")).select(
        "doc_id",
        "shard",
        F.when(F.col("shard_bytes") > shard_bytes, F.floor(F.col("copy") / F.col("a_page"))).otherwise(0).cast("int").alias("page"),
        "n_bytes",
        "shard_bytes",
    )
