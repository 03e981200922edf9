"""SMOTE: synthetic minority rows between a row and one of its nearest neighbours.

Steps, all distributed:

1. Exact k nearest minority neighbours of every minority row.  The minority
   vectors are broadcast once (after a count proves them within
   ``broadcast_max_rows``) and every task searches its share of the rows, comparing
   each only with the cells of vectors around it.
2. Minority rows are numbered 0..m-1 with the bucketed hash rank.
3. ``spark.range(n_new)`` draws, per synthetic row, a minority row, one of
   its neighbours and a gap u in [0, 1) from seeded hashes of the draw id; an
   equi-join on the row number fetches the row, and the new vector is
   x + u * (y - x).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.hashing import seeded_hash, uniform01
from clickscope.operators.sampling import bucketed_rank
from clickscope.runtime import materialize

DEFAULT_NEIGHBOURS = 5
KNN_BROADCAST_MAX_ROWS = 100_000
KNN_ROWS_PER_SLAB = 20_000
#: Vectors that the search takes or leaves together.
CELL_ROWS = 128


def _cells(points: np.ndarray, size: int) -> list[np.ndarray]:
    """The numbers of the points, cut at medians into cells of at most ``size`` near ones."""
    todo, done = [np.arange(len(points))], []
    while todo:
        cell = todo.pop()
        if len(cell) <= size:
            done.append(cell)
            continue
        inside = points[cell]
        order = inside[:, np.ptp(inside, axis=0).argmax()].argpartition(len(cell) // 2)
        todo += [cell[order[: len(cell) // 2]], cell[order[len(cell) // 2 :]]]
    return done


def search(q_ids, q_pts, r_ids, r_pts, r_mult, k, own_mult) -> list[list[tuple[float, np.ndarray]]]:
    """Per query, up to ``k`` (distance, vector) neighbour entries, exact.

    First come the query's own extra copies (distance 0), then distinct reference vectors
    by distance, each repeated by its multiplicity.

    References lie in cells with known bounds.  Those of the cells next to a query limit how
    far its neighbours can be, and only cells that reach into this distance are compared.
    """
    out = [[(0.0, x)] * int(min(k, m - 1)) for x, m in zip(q_pts, own_mult)]
    if not len(q_pts) or not len(r_pts):
        return out
    boxes = _cells(r_pts, CELL_ROWS)
    low, high = (np.array([f(r_pts[box], axis=0) for box in boxes]) for f in (np.min, np.max))
    squares, take = (r_pts * r_pts).sum(axis=1), min(k, len(r_pts))
    # The cells next to a query hold ``k`` others besides the query itself.
    nearby = min(len(boxes), 2 + 2 * (k + 1) // CELL_ROWS)
    for some in _cells(q_pts, CELL_ROWS // 2):
        x = q_pts[some]

        def distances(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            refs = np.sort(np.concatenate([boxes[c] for c in cells]))
            d2 = np.clip((x * x).sum(axis=1)[:, None] + squares[refs] - 2.0 * (x @ r_pts[refs].T), 0.0, None)
            d2[q_ids[some][:, None] == r_ids[refs]] = np.inf
            return refs, d2, np.partition(d2, take - 1, axis=1)[:, take - 1 : take]

        away = (np.maximum(np.maximum(low - x[:, None], x[:, None] - high), 0.0) ** 2).sum(axis=2)
        _, _, reach = distances(np.unique(away.argpartition(nearby - 1, axis=1)[:, :nearby]))
        # Some room for rounding, which grows with the squares that distances are made of.
        room = 1e-9 * (1.0 + (x * x).sum(axis=1)[:, None])
        refs, d2, reach = distances(np.flatnonzero((away <= reach + room).any(axis=0)))
        row, at = np.nonzero((d2 <= reach) & np.isfinite(d2))
        order = np.lexsort((at, d2[row, at], row))
        for i, j in zip(row[order], at[order]):
            entries = out[some[i]]
            if len(entries) < k:
                entries.extend([(float(np.sqrt(d2[i, j])), r_pts[refs[j]])] * int(min(r_mult[refs[j]], k - len(entries))))
    return out


def nearest_neighbours(
    minority: DataFrame, k: int, vec: str = "pca", key: str = "_row",
    broadcast_max_rows: int = KNN_BROADCAST_MAX_ROWS, rows_per_slab: int = KNN_ROWS_PER_SLAB,
) -> DataFrame:
    """(key, neighbours): the k nearest other rows' vectors, nearest first, exact.

    Identical vectors are collapsed first (with their multiplicity).  When
    the distinct vectors fit the broadcast bound they are broadcast and every
    task searches its share of rows.  Otherwise the search is partitioned:
    distinct vectors are cut into slabs by quantiles of the first coordinate,
    each slab is searched on its own, and each point is then sent only to
    the slabs whose first-coordinate range lies within its current k-th
    distance -- a neighbour can be no closer than its first-coordinate gap --
    so the result stays exact while every task holds at most a few slabs.
    """
    spark = minority.sparkSession
    distinct = materialize(
        minority.groupBy(vec).agg(F.count(F.lit(1)).alias("_mult"))
        .withColumn("_vid", F.monotonically_increasing_id())
    )
    n_distinct = distinct.count()
    tasks = max(1, spark.sparkContext.defaultParallelism)
    out_schema = "_vid bigint, _cand array<struct<d:double,v:array<double>>>"

    if n_distinct <= broadcast_max_rows:
        local = distinct.select("_vid", vec, "_mult").toPandas()
        shared = spark.sparkContext.broadcast((
            local["_vid"].to_numpy(),
            np.array(local[vec].tolist(), dtype=float).reshape(len(local), -1),
            local["_mult"].to_numpy(),
        ))

        def by_broadcast(batches):
            r_ids, r_pts, r_mult = shared.value
            for batch in batches:
                q_pts = np.array(batch[vec].tolist(), dtype=float).reshape(len(batch), -1)
                res = search(batch["_vid"].to_numpy(), q_pts, r_ids, r_pts, r_mult, k, batch["_mult"].to_numpy())
                yield pd.DataFrame({"_vid": batch["_vid"], "_cand": [[{"d": d, "v": list(v)} for d, v in e] for e in res]})

        cands = distinct.select("_vid", vec, "_mult").repartition(tasks).mapInPandas(by_broadcast, out_schema)
    else:
        cands = _slab_search(distinct, k, vec, rows_per_slab, out_schema)

    neighbours = materialize(cands).select("_vid", F.transform("_cand", lambda e: e["v"]).alias("neighbours"))
    per_vector = distinct.join(neighbours, "_vid").select(vec, "neighbours")
    return minority.select(key, vec).join(per_vector, vec).select(key, "neighbours")


def _slab_search(distinct: DataFrame, k: int, vec: str, rows_per_slab: int, out_schema: str) -> DataFrame:
    """Exact k-nearest search over slabs of the first coordinate (see nearest_neighbours)."""
    from pyspark.ml.feature import Bucketizer

    n = distinct.count()
    slabs = max(1, math.ceil(n / rows_per_slab))
    x0 = F.col(vec)[0]
    cuts = distinct.agg(
        F.percentile_approx(x0, F.array(*[F.lit(i / slabs) for i in range(1, slabs)]), 10_000)
    ).first()[0] if slabs > 1 else []
    splits = [-float("inf"), *sorted(set(float(c) for c in cuts)), float("inf")]

    def slab_of(df: DataFrame, col: str, out: str) -> DataFrame:
        return Bucketizer(splits=splits, inputCol=col, outputCol=out).transform(df)

    pts = materialize(slab_of(distinct.withColumn("_x0", x0), "_x0", "_slab"))

    def local_search(frame):
        q = np.array(frame[vec].tolist(), dtype=float).reshape(len(frame), -1)
        ids, mult = frame["_vid"].to_numpy(), frame["_mult"].to_numpy()
        res = search(ids, q, ids, q, mult, k, mult)
        radius = [e[-1][0] if len(e) >= k else float("inf") for e in res]
        return pd.DataFrame({
            "_vid": ids, "_radius": radius,
            "_cand": [[{"d": d, "v": list(v)} for d, v in e] for e in res],
        })

    local = materialize(
        pts.groupBy("_slab").applyInPandas(
            local_search, "_vid bigint, _radius double, _cand array<struct<d:double,v:array<double>>>"
        )
    )
    # Each point re-queries only the slabs that its current radius reaches.
    reach = pts.join(local.select(F.col("_vid").alias("_qid"), "_radius"), F.col("_vid") == F.col("_qid")).drop("_qid")
    reach = reach.withColumns({
        "_lo": F.when(F.col("_radius") < float("inf"), F.col("_x0") - F.col("_radius")).otherwise(float("-inf")),
        "_hi": F.when(F.col("_radius") < float("inf"), F.col("_x0") + F.col("_radius")).otherwise(float("inf")),
    })
    reach = slab_of(slab_of(reach, "_lo", "_slab_lo"), "_hi", "_slab_hi")
    queries = reach.select(
        "_vid", vec, "_mult",
        F.explode(F.sequence(F.col("_slab_lo").cast("int"), F.col("_slab_hi").cast("int"))).alias("_target"),
        "_slab",
    ).where(F.col("_target") != F.col("_slab").cast("int"))
    refs = pts.select(
        F.col("_vid").alias("_rid"), F.col(vec).alias("_rvec"), F.col("_mult").alias("_rmult"),
        F.col("_slab").cast("int").alias("_target"),
    )

    def remote_search(q_frame, r_frame):
        if len(q_frame) == 0:
            return pd.DataFrame({"_vid": [], "_cand": []})
        q = np.array(q_frame[vec].tolist(), dtype=float).reshape(len(q_frame), -1)
        r = (
            np.array(r_frame["_rvec"].tolist(), dtype=float).reshape(len(r_frame), q.shape[1])
            if len(r_frame) else np.zeros((0, q.shape[1]))
        )
        no_copies = np.ones(len(q_frame), dtype=int)
        res = search(
            q_frame["_vid"].to_numpy(), q, r_frame["_rid"].to_numpy(), r, r_frame["_rmult"].to_numpy(),
            k, no_copies,
        )
        return pd.DataFrame({"_vid": q_frame["_vid"], "_cand": [[{"d": d, "v": list(v)} for d, v in e] for e in res]})

    remote = queries.groupBy("_target").cogroup(refs.groupBy("_target")).applyInPandas(remote_search, out_schema)
    both = local.select("_vid", "_cand").unionByName(remote)

    # Structs are in the order of their first field, the distance.
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("_cand"))), 1, k)
    return both.groupBy("_vid").agg(merged.alias("_cand"))


def smote(
    train: DataFrame, k_neighbours: int = DEFAULT_NEIGHBOURS, label: str = "purchased",
    vec: str = "pca", key: str = "visitorid",
) -> DataFrame:
    """Training rows (synthetic = false) plus synthetic minority rows until classes are equal.

    Output columns: key (null on synthetic rows), vec, label, synthetic, and
    ``row_key`` -- the key for real rows and -1 - draw for synthetic ones, a
    stable identifier for fold assignment.
    """
    counts = {int(r[0]): int(r[1]) for r in train.groupBy(label).count().collect()}
    base = train.select(
        key, vec, F.col(label).cast("int").alias(label), F.lit(False).alias("synthetic"),
        F.col(key).cast("bigint").alias("row_key"),
    )
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return base
    minority_label = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts.values())
    m = counts[minority_label]
    n_new = majority - m
    if m < 2:
        raise ValueError("SMOTE needs at least two minority rows")
    k = min(k_neighbours, m - 1)
    minority = materialize(
        train.where(F.col(label) == minority_label).select(F.col(key).alias("_row"), vec)
    )
    ranked = bucketed_rank(minority, "smote", [], key="_row")
    knn = nearest_neighbours(minority, k, vec, "_row")
    table = ranked.join(knn, "_row").select(F.col("rank").alias("_pick"), vec, "neighbours")
    spark = train.sparkSession
    draws = spark.range(n_new).select(
        F.col("id").alias("_draw"),
        F.pmod(seeded_hash("smote-row", "id"), F.lit(m)).alias("_pick"),
        F.pmod(seeded_hash("smote-neighbour", "id"), F.lit(k)).cast("int").alias("_nb"),
        uniform01("smote-gap", "id").alias("_u"),
    )
    joined = draws.join(table, "_pick")
    y = F.element_at(F.col("neighbours"), F.col("_nb") + 1)
    new_vec = F.zip_with(F.col(vec), y, lambda a, b: a + F.col("_u") * (b - a))
    synthetic = joined.select(
        F.lit(None).cast(train.schema[key].dataType).alias(key),
        new_vec.alias(vec),
        F.lit(minority_label).cast("int").alias(label),
        F.lit(True).alias("synthetic"),
        (F.lit(-1) - F.col("_draw")).cast("bigint").alias("row_key"),
    )
    return base.unionByName(synthetic)
