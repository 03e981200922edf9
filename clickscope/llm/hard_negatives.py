"""Mining of hard negatives: rows of other labels that score nearly as high as a positive.

An anchor's positives are the rows of its label that score highest with it.  Each
positive has a window of scores, from a low to a high share of its own, and its hard
negatives are the best rows of other labels inside.  The windows of an anchor overlap,
so searching each would read the rows again and again.  Instead, the windows' upper limits
split the scores into disjoint slots.  Every task keeps the best rows of each slot, and
these are merged once for all tasks.  A window then begins with its own slot and goes on
through the lower ones until it has enough rows.

Anchors are taken a block at a time; each block is compared with all rows, where these
lie.  Only the block, whose size is bounded, and its best rows travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.runtime import stored, work_path

#: Anchors that are compared with all rows in one go, and rows compared at a time.
ANCHORS_AT_ONCE = 2048
ROWS_AT_ONCE = 2048
_NONE = -(2**62)


def _matrix(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """Whole-numbered vectors of ``size`` components; what shorter ones lack is 0."""
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = np.zeros((len(counts), size))
    inside = place < size
    out[row[inside], place[inside]] = np.floor(scale * flat[inside])
    return out


class _Best:
    """The ``k`` highest scores of each anchor so far, smaller ids first on a tie."""

    def __init__(self, anchors: int, k: int):
        self.k = k
        self.scores = np.full((anchors, k), _NONE, np.int64)
        self.ids = np.full((anchors, k), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a column for each of ``ids``, which ascend; it is used up."""
        rows = np.arange(len(scores))
        for _ in range(min(self.k, len(ids))):
            at = scores.argmax(1)
            top = scores[rows, at]
            better = top > _NONE
            if not better.any():
                break
            all_scores = np.column_stack([self.scores, top])
            all_ids = np.column_stack([self.ids, np.where(better, ids[at], np.iinfo(np.int64).max)])
            order = np.lexsort((all_ids, -all_scores))[:, : self.k]
            self.scores, self.ids = (np.take_along_axis(x, order, 1) for x in (all_scores, all_ids))
            scores[rows, at] = _NONE


def _search(
    rows: DataFrame, anchors: pa.Table, k: int, scale: int, slots: int, masks: Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]
) -> DataFrame:
    """The best ``k`` rows of each anchor and slot, as (anchor_id, slot, score, id, rank).

    ``masks`` gets the scores and whether labels agree, and gives what belongs to each slot.
    """
    size = max(1, anchors["vector"].combine_chunks().value_lengths().to_numpy().max())
    sent = rows.sparkSession.sparkContext.broadcast((
        anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"].combine_chunks(), size, scale),
    ))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, labels, matrix = sent.value
        best = [_Best(len(anchor_ids), k) for _ in range(slots)]
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE).sort_by("id")
                ids, label = part["id"].to_numpy(), part["label"].to_numpy()
                product = matrix @ _matrix(part["vector"], size, scale).T
                scores = np.clip(product, _NONE + 1, -_NONE).astype(np.int64)
                same, other = labels[:, None] == label, anchor_ids[:, None] != ids
                for slot, mask in enumerate(masks(scores, same)):
                    best[slot].add(np.where(mask & other, scores, _NONE), ids)
        for slot, found in enumerate(best):
            row, place = np.nonzero(found.scores > _NONE)
            columns = [anchor_ids[row], np.full(len(row), slot, np.int32), found.scores[row, place], found.ids[row, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "score", "id"])

    found = rows.mapInArrow(run, "anchor_id long, slot int, score long, id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mine_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, window: tuple[int, int], scale: int) -> DataFrame:
    near = _search(rows, anchors, positives, scale, 1, lambda scores, same: iter([same]))
    near = stored(near.select("anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # The limits of each anchor's windows; the last upper limit ends the lowest slot.
    place = {anchor: i for i, anchor in enumerate(anchors["id"].to_pylist())}
    upper = np.full((len(place), positives + 1), _NONE, np.int64)
    lower = np.full((len(place), positives), -_NONE, np.int64)
    top = near.toArrow()
    row = np.array([place[a] for a in top["anchor_id"].to_pylist()], np.int64)
    rank, score = top["rank"].to_numpy() - 1, top["positive_score"].to_numpy()
    upper[row, rank] = window[1] * score // 100
    lower[row, rank] = -(-window[0] * score // 100)

    def slots(scores: np.ndarray, same: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(positives):
            yield ~same & (scores <= upper[:, i, None]) & (scores > upper[:, i + 1, None]) & (scores >= lower[:, i, None])

    found = _search(rows, anchors, negatives, scale, positives, slots)
    # Slots descend, so ordered by slot and rank an anchor's rows descend too.
    merged = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "rank", "id", "score"))).alias("found"))
    least = F.ceil(F.col("positive_score") * window[0] / 100)
    inside = F.filter("found", lambda x: (x["slot"] >= F.col("rank") - 1) & (x["score"] >= least))
    return near.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "hit")
    ).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("negative_id"),
        "positive_score", F.col("hit.score").alias("negative_score"),
    )


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """The hard negatives of every anchor, by positive, as ranked rows.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` says which rows are
    anchors.  Components are multiplied by ``scale`` and rounded down, and a score is the
    inner product.  Of an anchor's ``positives`` best rows with its label, each gets the
    first ``negatives`` rows of other labels that score between ``window`` per cent of it.
    Higher scores come first, then smaller ids.

    Defined results: rows with a null id, label, vector or component, or one that isn't
    finite, take no part.  Shorter vectors count as filled up with zeros.  An anchor id that
    repeats counts once, with its smallest label and vector, and no row with that id is its
    partner; other rows count as often as they come.  Scores are exact up to 2**53.
    """
    spark = rows.sparkSession
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    named = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~odd)
    chosen = usable.where(is_anchor).select(*named).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = stored(chosen.select("id", "row.*"), "anchors")
    blocks = -(-chosen.count() // ANCHORS_AT_ONCE)
    path = work_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        anchors = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if len(anchors):
            _mine_block(usable.select(*named), anchors, positives, negatives, window, scale).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
