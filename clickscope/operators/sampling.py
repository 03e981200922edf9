"""Seeded, partition-independent sampling, splitting and fold assignment.

Every draw ranks rows by h(salt, key) (see :mod:`clickscope.functions.hashing`),
ties by key, so results do not depend on partitioning or row order.

* Selecting the n smallest rows never sorts the whole table: h is uniform, so
  a hash cut-off chosen from the row count keeps about n rows plus a margin,
  and only those candidates are ordered.
* Exact ranks within a class use equal-probability hash buckets: bucket
  totals (a small table) give each bucket's offset, and a window local to
  each bucket ranks its rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.hashing import HASH_RANGE, seeded_hash

ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 1_000_000


def _hash_col(salt: str, key: str):
    return seeded_hash(salt, key)


def _candidates(df: DataFrame, n: int, total: int, h) -> DataFrame:
    """Rows whose hash is below a cut-off expected to keep n rows plus a margin."""
    frac = (n + 6.0 * math.sqrt(n) + 100.0) / total
    while True:
        if frac >= 1.0:
            return df
        cut = int(frac * HASH_RANGE)
        cand = df.where(h < F.lit(cut))
        if cand.count() >= n:
            return cand
        frac *= 2.0


def smallest_by_hash(
    df: DataFrame, n: int, salt: str, key: str = "visitorid", total: int | None = None
) -> DataFrame:
    """The min(n, rows) rows with the smallest (h(salt, key), key), columns unchanged.

    ``df`` should be materialized: it is counted and then filtered.
    """
    if n <= 0:
        return df.limit(0)
    total = df.count() if total is None else total
    if n >= total:
        return df
    h = _hash_col(salt, key)
    cand = _candidates(df, n, total, h)
    return cand.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def sample_rows(df: DataFrame, n: int = 50_000, key: str = "visitorid") -> DataFrame:
    """The fixed-size seeded sample used to cap the cost of the k scan."""
    return smallest_by_hash(df, n, "sample", key)


def downsample_negatives(
    df: DataFrame, n: int = 150_000, label: str = "purchased", key: str = "visitorid"
) -> DataFrame:
    """Every positive row plus the n negatives with the smallest h('neg', key)."""
    positives = df.where(F.col(label) == 1)
    negatives = df.where(F.col(label) == 0)
    return positives.unionByName(smallest_by_hash(negatives, n, "neg", key))


def class_counts(df: DataFrame, label: str = "purchased") -> dict[int, int]:
    """Rows per class (a handful of numbers)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def test_quotas(counts: dict[int, int], test_size: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(test_size * n) shared by largest remainder, ties to the lower class."""
    n = sum(counts.values())
    if n == 0:
        return {}
    t = math.ceil(Fraction(str(test_size)) * n)
    exact = {c: Fraction(t * m, n) for c, m in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame, test_size: float = 0.2, label: str = "purchased", key: str = "visitorid"
) -> DataFrame:
    """visitorid, label and split ('train'/'test') with equal class shares.

    Within each class the rows with the smallest h('split', key), ties by
    key, fill the class's test quota.  Ranks come from :func:`bucketed_rank`,
    so no task orders more than one hash bucket of rows.
    """
    quotas = test_quotas(class_counts(df, label), test_size)
    ranked = bucketed_rank(df.select(key, label), "split", [label], key)
    is_test = F.lit(False)
    for c, q in quotas.items():
        is_test = is_test | ((F.col(label) == c) & (F.col("rank") < q))
    return ranked.select(
        key, label, F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def bucketed_rank(
    df: DataFrame, salt: str, partition_cols: list[str], key: str = "visitorid",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds ``rank`` (from 0) by (h(salt, key), key) within each partition group.

    h is uniform, so fixed hash ranges make buckets of equal expected size.
    Bucket totals form a table of groups x buckets rows -- bounded by the
    bucket count chosen here -- whose running sums are broadcast back as
    offsets; a window inside each (group, bucket) ranks its rows.
    """
    total = df.count()
    buckets = int(min(MAX_BUCKETS, max(1, math.ceil(total / rows_per_bucket))))
    h = _hash_col(salt, key)
    withb = df.withColumns(
        {"_h": h, "_b": F.floor(h / F.lit(HASH_RANGE / buckets)).cast("int")}
    )
    counts = withb.groupBy(*partition_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*partition_cols)
                .orderBy("_b")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    joined = withb.join(F.broadcast(offsets), on=[*partition_cols, "_b"])
    local = Window.partitionBy(*partition_cols, "_b").orderBy("_h", key)
    return joined.withColumn("rank", F.col("_off") + F.row_number().over(local) - 1).drop(
        "_h", "_b", "_off"
    )


def stratified_folds(
    train: DataFrame, k: int = 5, label: str = "purchased", key: str = "visitorid",
    salt: str = "fold",
) -> DataFrame:
    """visitorid, label and fold = (rank by h('fold', key) within class) mod k."""
    ranked = bucketed_rank(train.select(key, label), salt, [label], key)
    return ranked.select(key, label, F.pmod(F.col("rank"), F.lit(k)).cast("int").alias("fold"))


def class_balance(split: DataFrame, label: str = "purchased") -> DataFrame:
    """Rows per (split, label) with balanced weights and the positive-class weight."""
    counts = split.groupBy("split", F.col(label).alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    per_split = Window.partitionBy("split")
    split_rows = F.sum("rows").over(per_split)
    negatives = F.sum(F.when(F.col("label") == 0, F.col("rows")).otherwise(0)).over(per_split)
    positives = F.sum(F.when(F.col("label") == 1, F.col("rows")).otherwise(0)).over(per_split)
    return counts.select(
        "split",
        F.col("label").cast("int").alias("label"),
        "rows",
        (split_rows / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        (negatives / F.greatest(positives, F.lit(1))).cast("double").alias("pos_weight"),
    )


# Reference SQL (DuckDB) over ``shop_events``; h(salt, key) as defined above.


def _h_sql(salt: str, key: str = "visitorid") -> str:
    return f"CAST(('0x' || substr(md5('42:{salt}:' || CAST({key} AS VARCHAR)), 1, 13)) AS BIGINT)"


def _split_sql() -> str:
    from clickscope.operators.features import USER_FEATURES_SQL

    return (
        "WITH uf AS (" + USER_FEATURES_SQL + f"""),
neg AS (
  SELECT visitorid, purchased FROM uf WHERE purchased = 0
  ORDER BY {_h_sql('neg')}, visitorid LIMIT 150000),
down AS (SELECT visitorid, purchased FROM uf WHERE purchased = 1 UNION ALL SELECT * FROM neg),
tot AS (SELECT count(*) AS n, CAST(ceil(count(*) * 0.2) AS BIGINT) AS t FROM down),
cls AS (
  SELECT purchased, count(*) AS nc FROM down GROUP BY purchased),
q0 AS (
  SELECT c.purchased, (tot.t * c.nc) // tot.n AS base, (tot.t * c.nc) % tot.n AS rem, tot.t
  FROM cls c, tot),
q1 AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, purchased) AS rr,
    t - sum(base) OVER () AS extra FROM q0),
quota AS (SELECT purchased, base + CASE WHEN rr <= extra THEN 1 ELSE 0 END AS q FROM q1),
ranked AS (
  SELECT d.visitorid, d.purchased,
    row_number() OVER (PARTITION BY d.purchased ORDER BY {_h_sql('split')}, d.visitorid) - 1 AS rk
  FROM down d),
split AS (
  SELECT r.visitorid, CAST(r.purchased AS INTEGER) AS purchased,
    CASE WHEN r.rk < q.q THEN 'test' ELSE 'train' END AS split
  FROM ranked r JOIN quota q USING (purchased))
"""
    )


STRATIFIED_SPLIT_SQL = _split_sql() + "SELECT visitorid, purchased, split FROM split"

CLASS_BALANCE_SQL = _split_sql() + """,
cnt AS (SELECT split, purchased AS label, count(*) AS rows FROM split GROUP BY ALL)
SELECT split, CAST(label AS INTEGER) AS label, CAST(rows AS BIGINT) AS rows,
  sum(rows) OVER (PARTITION BY split) / (2.0 * rows) AS balanced_weight,
  CAST(sum(CASE WHEN label = 0 THEN rows ELSE 0 END) OVER (PARTITION BY split) AS DOUBLE)
    / greatest(sum(CASE WHEN label = 1 THEN rows ELSE 0 END) OVER (PARTITION BY split), 1)
    AS pos_weight
FROM cnt
"""

STRATIFIED_FOLDS_SQL = _split_sql() + f"""
SELECT visitorid, purchased,
  CAST((row_number() OVER (PARTITION BY purchased ORDER BY {_h_sql('fold')}, visitorid) - 1) % 5
    AS INTEGER) AS fold
FROM split WHERE split = 'train'
"""
