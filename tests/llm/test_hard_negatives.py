"""Hard negatives against a brute-force search, on made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from clickscope.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, slot string, id string"


def brute_force(rows):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, *_ in rows
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a, vector, label in usable:
        if a % 5:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, v, other in usable if i != a)
        for minus, p, _ in [r for r in ranked if r[2] == label][:5]:
            hits = [r for r in ranked if r[2] != label and -50 * minus <= -100 * r[0] <= -95 * minus]
            out += [(a, p, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(hits[:3], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    # Few distinct values give many ties, also at the windows' limits.
    made = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5, 0.96]) for _ in range(6)], rng.randrange(4), None, "k") for i in range(300)]
    made += [(i, [0.5] * 6, i % 4, None, "k") for i in range(300, 400)]
    odd = [(400, None, 1), (405, [0.1, None], 1), (410, [float("nan")] * 6, 1), (415, [0.5] * 6, None), (None, [0.5] * 6, 1),
           (420, [], 1), (425, [0.5], 2), (430, [0.5] * 6, 9), (435, [-0.5] * 6, 8), (436, [0.5] * 6, 8)]
    return made + [(*r, None, "k") for r in odd]


@pytest.mark.parametrize("at_once", [2048, 7])
def test_equals_brute_force(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", max(at_once, 30))
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", at_once)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_repeated_anchor_and_no_anchor(spark):
    rows = [(0, [1.0], 0), (0, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1), (2, [0.9], 1)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
    assert not hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 3).count()
    assert not hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count()
