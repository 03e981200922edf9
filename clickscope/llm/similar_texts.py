"""Near-duplicate join: all texts whose word shingles have a Jaccard similarity of 0.8.

A text's set holds its distinct runs of five words.  The join brings only
similar texts together:

1. Texts with equal sets are one set from here on.
2. Each set gets 40 keys, each from five min-hashes.  Sets that share a key go to
   the same group, named after the smallest shingle among them.
3. A group keeps a token-group matrix: its sets are ordered by size and cut into
   small blocks, and for each block the union of its shingles is stored.  A set
   is a query to all blocks.  Its overlap with a block's union bounds its overlap
   with every set in there, so only blocks within reach are opened and counted
   exactly.  Blocks whose sets are already connected with the query stay closed.
4. The links found make up connected components.

Every reported link is exact.  Two sets with a similarity of just 0.8 share no
key with a probability of 1 in 7 million, more similar ones still less often.

Defined results: a text of fewer than five words has one shingle, the whole; a
text without words has none and is linked with nothing, and so is a row without
a ``doc_id``.  Rows that repeat a ``doc_id`` count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.bytespans import ByteSpans, chunks, mix, windows
from clickscope.llm.components import connected_components
from clickscope.runtime import stored

WORDS = 5
#: Least Jaccard similarity of linked texts, in hundredths.
PERCENT = 80
_KEYS, _HASHES_A_KEY = 40, 5
_FACTORS = np.random.default_rng(7).integers(0, 2**31, _KEYS * _HASHES_A_KEY, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Sets of one group that a task compares with as many others; larger groups are
#: dealt over several tasks, one for each pair of parts.
PART_SETS = 2_000
_BLOCK_SETS = 32


def shingle_sets(spans: ByteSpans) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    starts, ends, texts = spans.words()
    words = spans.hashes(starts, ends)
    n = len(spans.offsets) - 1
    length = np.bincount(texts, minlength=n)
    values, first = windows(words, texts, WORDS)
    border = np.searchsorted(texts[first], np.arange(n + 1))
    sets = [np.unique(values[a:b]) for a, b in zip(border[:-1].tolist(), border[1:].tolist())]
    for size in range(1, WORDS):
        if (short := length == size).any():
            values, first = windows(words, texts, size)
            whole = short[texts[first]]
            for text, value in zip(texts[first][whole].tolist(), values[whole]):
                sets[text] = value[None]
    return sets


def _keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of a set; two sets share each with the fifth power of their similarity."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for k in range(0, len(x), 4096):
        np.minimum(low, (x[k : k + 4096, None] * _FACTORS).min(0), out=low)
    parts = low.reshape(_KEYS, _HASHES_A_KEY).astype(np.uint64)
    key = np.arange(_KEYS, dtype=np.uint64)
    for k in range(_HASHES_A_KEY):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
    return key.view(np.int64)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, spans in chunks(batch.column(1), fold_case=True):
            sets = shingle_sets(spans)
            sizes = np.array([len(s) for s in sets], np.int64)
            digest = [b"".join((s.sum().tobytes(), mix(s ^ np.uint64(len(s))).sum().tobytes())) for s in sets]
            keys = [_keys(s) if len(s) else np.empty(0, np.int64) for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(sets)),
                    pa.array(sizes),
                    pa.array(digest, pa.binary()),
                    pa.array([int(s[0].view(np.int64)) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(offsets, np.concatenate(keys)),
                ],
                names=["doc_id", "n_shingles", "set_key", "lowest", "keys"],
            )


class _Forest:
    """Union-find over the rows of one task; the smallest row is the root."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, row: int, others: np.ndarray) -> None:
        roots = np.unique(self.root[np.append(others, row)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the smallest row that links of these sets lead to."""
    n = len(sets)
    forest = _Forest(n)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    vocabulary, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes[order])
    begins = ends - sizes[order]
    # The matrix: which blocks' unions hold a token, as runs of one table.
    block = np.repeat(np.arange(n) // _BLOCK_SETS, sizes[order])
    n_blocks = -(-n // _BLOCK_SETS)
    cells = np.unique(token * n_blocks + block)
    cell_block, cell_start = cells % n_blocks, np.searchsorted(cells, np.arange(len(vocabulary) + 1) * n_blocks)
    smallest = sizes[order][::_BLOCK_SETS]
    asked = np.zeros(len(vocabulary), bool)
    for at in range(n):
        own, size = token[begins[at] : ends[at]], ends[at] - begins[at]
        counts = cell_start[own + 1] - cell_start[own]
        runs = np.repeat(cell_start[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        overlap = np.bincount(cell_block[runs], minlength=n_blocks)
        # Jaccard p/100 takes an overlap of p/(100+p) of both sizes together.
        within = (100 + PERCENT) * overlap >= PERCENT * (size + np.maximum(smallest, size))
        within[: at // _BLOCK_SETS] = False  # those have asked before
        if not within.any():
            continue
        asked[own] = True
        for b in np.flatnonzero(within).tolist():
            lo, hi = max(b * _BLOCK_SETS, at + 1), min((b + 1) * _BLOCK_SETS, n)
            if lo >= hi or (forest.root[order[lo:hi]] == forest.root[order[at]]).all():
                continue
            shared = np.add.reduceat(asked[token[begins[lo] : ends[hi - 1]]], begins[lo:hi] - begins[lo], dtype=np.int64)
            linked = 100 * shared >= PERCENT * (size + sizes[order[lo:hi]] - shared)
            if linked.any():
                forest.join(order[at], order[lo:hi][linked])
        asked[own] = False
    return forest.root


def _link_group(table: pa.Table) -> pa.Table:
    """Links of one group (columns ``id`` and ``text``), a star for each component."""
    table = table.select(["id", "text"]).sort_by("id")
    sets = [s for _, spans in chunks(table["text"], fold_case=True) for s in shingle_sets(spans)]
    root = link_sets(sets)
    rows = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"u": table["id"].take(pa.array(rows)), "v": table["id"].take(pa.array(root[rows]))})


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest linked ``doc_id``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    signatures = stored(
        docs.mapInArrow(
            _signature_batches,
            f"doc_id {kind}, n_shingles long, set_key binary, lowest long, keys array<long>",
        ),
        "shingle-signatures",
    )
    sets = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
    sets = sets.agg(F.min(F.struct("doc_id", "lowest", "keys")).alias("s"), F.count("*").alias("copies"))
    sets = stored(sets.select("set_key", "s.*", "copies"), "distinct-sets")

    # Where the sets that share a key meet.
    keyed = sets.select(F.col("doc_id").alias("id"), "lowest", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("lowest").alias("group"), F.count("*").alias("n")).where("n > 1")
    visits = stored(keyed.join(shared, "key").select("id", "group").distinct(), "group-visits")
    parts = visits.groupBy("group").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    visits = visits.join(parts, "group").withColumn("part", own)
    visits = visits.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    visits = visits.select("id", "group", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))

    # Both sides grow with the corpus, so neither is ever broadcast.
    met = visits.hint("merge").join(docs, F.col("id") == F.col("doc_id")).select("group", "a", "b", "id", "text")
    links = met.groupBy("group", "a", "b").applyInArrow(_link_group, f"u {kind}, v {kind}")
    components = connected_components(links)

    classes = sets.join(components, sets["doc_id"] == components["u"], "left")
    classes = classes.where("copies > 1 OR component IS NOT NULL")
    classes = stored(classes.select("set_key", F.coalesce("component", "doc_id").alias("class")), "text-classes")
    return signatures.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id"),
    )
