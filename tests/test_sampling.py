"""Seeded sampling, splitting, folds and class balance on imbalanced rows."""

import pytest

from clickscope.functions.hashing import python_hash, seeded_hash
from clickscope.operators import sampling as S


@pytest.fixture(scope="module")
def vectors(spark):
    rows = []
    for i in range(200):
        y = int(i < 20)
        rows.append((i, [float(i % 7 + 10 * y), float(i % 11 + 10 * y)], y))
    return spark.createDataFrame(rows, "visitorid bigint, pca array<double>, purchased int")


def test_hash_matches_definition(spark):
    df = spark.range(1, 2).withColumnRenamed("id", "visitorid")
    assert df.select(seeded_hash("split", "visitorid")).first()[0] == 395564748546502
    assert python_hash("split", 1) == 395564748546502


def test_sample_is_smallest_hashes(vectors):
    got = sorted(r["visitorid"] for r in S.smallest_by_hash(vectors, 30, "sample").collect())
    want = sorted(sorted(range(200), key=lambda i: (python_hash("sample", i), i))[:30])
    assert got == want
    assert S.smallest_by_hash(vectors, 500, "sample").count() == 200


def test_downsample_split_balance(vectors):
    down = S.downsample_negatives(vectors, n=80)
    counts = S.class_counts(down)
    assert counts == {1: 20, 0: 80}
    split = S.stratified_split(down, 0.2)
    tally = {(r["split"], r["purchased"]): r["count"] for r in split.groupBy("split", "purchased").count().collect()}
    assert tally == {("test", 1): 4, ("test", 0): 16, ("train", 1): 16, ("train", 0): 64}
    bal = {(r["split"], r["label"]): r for r in S.class_balance(split).collect()}
    assert bal[("train", 1)]["pos_weight"] == 4.0
    assert bal[("train", 1)]["balanced_weight"] == 2.5
    assert bal[("train", 0)]["balanced_weight"] == 0.625


def test_quotas_largest_remainder():
    assert S.test_quotas({0: 80, 1: 20}, 0.2) == {0: 16, 1: 4}
    q = S.test_quotas({0: 7, 1: 3}, 0.25)
    assert sum(q.values()) == 3


def test_folds_balanced_and_partition_free(vectors):
    train = vectors
    folds = S.stratified_folds(train, 5)
    sizes = {}
    for r in folds.groupBy("purchased", "fold").count().collect():
        sizes.setdefault(r["purchased"], []).append(r["count"])
    for v in sizes.values():
        assert max(v) - min(v) <= 1
    again = S.stratified_folds(train.repartition(7), 5)
    assert sorted(folds.collect()) == sorted(again.collect())
