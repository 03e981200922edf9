"""Exact neighbour search and SMOTE laws on small made-up vectors."""

import tracemalloc

import numpy as np
import pytest

from clickscope.operators import oversampling as O


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(11)
    pts = rng.normal(size=(400, 3)).round(1)
    pts[50:60] = pts[0]  # repeated vectors, made up for the test
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(pts)]
    return pts, spark.createDataFrame(rows, "_row bigint, pca array<double>")


def _brute(pts, k):
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    return np.sort(d, axis=1)[:, :k]


@pytest.mark.parametrize("mode", ["broadcast", "slabs"])
def test_neighbours_are_exact(points, mode):
    pts, df = points
    k = 5
    kwargs = {} if mode == "broadcast" else {"broadcast_max_rows": 0, "rows_per_slab": 40}
    got = {r["_row"]: r["neighbours"] for r in O.nearest_neighbours(df, k, **kwargs).collect()}
    want = _brute(pts, k)
    assert len(got) == len(pts)
    for i, nbrs in got.items():
        dist = np.sort(np.sqrt(((np.array(nbrs) - pts[i]) ** 2).sum(axis=1)))
        assert np.allclose(dist, want[i], atol=1e-9), i


def test_each_vector_is_compared_with_near_ones_only():
    pts = np.random.default_rng(5).normal(size=(30_000, 3))
    ids, once = np.arange(len(pts)), np.ones(len(pts), int)
    tracemalloc.start()
    found = O.search(ids[:300], pts[:300], ids, pts, once, 5, once[:300])
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # The distances of 64 vectors to all others take 15 MB, and are needed several times.
    assert most < 12e6
    for i, entries in enumerate(found):
        distance = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        assert np.allclose([d for d, _ in entries], np.sort(distance)[1:6])


def test_smote_laws(spark):
    rows = []
    for i in range(200):
        y = int(i < 20)
        rows.append((i, [float(i % 7 + 10 * y), float(i % 11 + 10 * y)], y))
    train = spark.createDataFrame(rows, "visitorid bigint, pca array<double>, purchased int")
    out = O.smote(train)
    counts = {(r["purchased"], r["synthetic"]): r["count"] for r in out.groupBy("purchased", "synthetic").count().collect()}
    assert counts == {(1, False): 20, (0, False): 180, (1, True): 160}
    minority = np.array([r[1] for r in rows[:20]])
    for r in out.where("synthetic").collect():
        x = np.array(r["pca"])
        # Each new point lies on a segment between two minority points.
        ok = False
        for a in minority:
            for b in minority:
                ab = b - a
                if np.allclose(ab, 0):
                    ok = ok or np.allclose(x, a)
                    continue
                u = np.dot(x - a, ab) / np.dot(ab, ab)
                if -1e-9 <= u < 1 + 1e-9 and np.allclose(a + u * ab, x, atol=1e-9):
                    ok = True
        assert ok
