"""Removal of long repeated byte strings with a family of suffix indexes.

A byte goes if it lies in a string of 200 bytes that also starts anywhere else, in
another text or in the same one.  Suffix arrays of all positions would take eight
times the text's size, so the arrays are sparse: of the suffixes that begin
inside a 200-byte string, only the one with the least hash of its first 32 bytes
is indexed.  The choice depends on the string alone, so equal strings meet at
the same suffix and no repeat is missed.

Each batch of texts gets a suffix table of its own.  It is merge-scanned against
the tables, or levels, of earlier batches, and then becomes a level itself.
Two levels of one size are merged into one of double size, so n batches leave
at most log2(n) levels and each suffix is rewritten as often.

The scan first compares *zones*, the bytes of all 200-byte strings that one suffix
stands for.  Equal zones repeat as a whole.  Only where a zone shares its suffix
but not all of its bytes, at the ends of a repeat, are single strings compared.

Defined results: a null text is empty; texts below 200 bytes lose nothing.
Repeats are judged on the input, not on what is left of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.bytespans import ByteSpans, chunks, mix
from clickscope.runtime import stored

LENGTH = 200
_SEED = 32


def _key() -> Column:
    """What makes a text: copies of a row share it, and nothing else."""
    return F.xxhash64("doc_id", "text")


def sampled_suffixes(spans: ByteSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts, positions, and first and last 200-byte strings of the indexed suffixes."""
    n, reach = len(spans.data), LENGTH - _SEED + 1
    strings = n - LENGTH + 1
    if strings < 1:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    at = np.arange(n - _SEED + 1)
    # Hash and position in one number: the least is the leftmost of the least hash.
    value = spans.hashes(at, at + _SEED)
    value &= np.uint64(0xFFFFFFFF00000000)
    value |= at.astype(np.uint64)
    # The least of any ``reach`` values: the end of one block and the start of the next.
    blocks = np.full((-(-len(value) // reach) + 1, reach), np.iinfo(np.uint64).max)
    blocks.ravel()[: len(value)] = value
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(ahead[:strings], behind[reach - 1 : reach - 1 + strings])
    suffix = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    long = np.diff(spans.offsets) >= LENGTH
    inside = np.zeros(n + 1, np.int64)
    inside[spans.offsets[:-1][long]] = 1
    inside[spans.offsets[1:][long] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:strings]) > 0
    changes = suffix[1:] != suffix[:-1]
    first = np.flatnonzero(inside & np.append(True, changes | ~inside[:-1]))
    last = np.flatnonzero(inside & np.append(changes | ~inside[1:], True))
    return np.searchsorted(spans.offsets, first, "right") - 1, suffix[first], first, last


def _suffix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, spans in chunks(batch.column(1)):
            texts, suffix, first, last = sampled_suffixes(spans)
            zone = spans.hashes(first, last + LENGTH) + (suffix - first).astype(np.uint64)
            place = (first - spans.offsets[texts]) << 8 | last - first
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(spans.hashes(suffix, suffix + _SEED).view(np.int64)),
                    pa.array(mix(zone).view(np.int64)),
                    batch.column(0).take(pa.array(row + texts)),
                    pa.array(place),
                ],
                names=["seed", "zone", "key", "place"],
            )


def _packed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text by itself; texts are what the joins below move most of."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = pa.array([pack((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), packed], names=["key", "doc_id", "packed"])


def _zone_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the zones out of their texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        zones = batch.column("zones")
        flat, counts = zones.flatten(), zones.value_lengths().to_numpy(zero_copy_only=False)
        place = flat.field("place").to_numpy()
        first, stop = place >> 8, (place >> 8) + (place & 0xFF) + LENGTH
        cut, at = [], np.cumsum(counts) - counts
        for packed, k, n in zip(batch.column("packed"), at.tolist(), counts.tolist()):
            data = unpack(packed.as_py())
            cut.extend(data[a:b] for a, b in zip(first[k : k + n].tolist(), stop[k : k + n].tolist()))
        keys = batch.column("key").take(pa.array(np.repeat(np.arange(len(batch)), counts)))
        yield pa.RecordBatch.from_arrays(
            [flat.field("seed"), keys, pa.array(first), pa.array(cut, pa.binary())], names=["seed", "key", "first", "bytes"]
        )


def _equal_strings(zones: pa.Table) -> pa.RecordBatch:
    """The runs of 200-byte strings that occur twice in zones of one or more seeds."""
    data = zones["bytes"].combine_chunks()
    sizes = np.array([len(b) for b in data.to_pylist()], np.int64)
    ends = np.cumsum(sizes)
    spans = ByteSpans(np.frombuffer(b"".join(data.to_pylist()), np.uint8), np.append(0, ends))
    counts = sizes - LENGTH + 1
    zone = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (ends - sizes)[zone] + within
    _, back, times = np.unique(spans.hashes(start, start + LENGTH), return_inverse=True, return_counts=True)
    hit = np.flatnonzero(times[back] > 1)
    runs = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(zone[hit]) > 0))[: len(hit)])
    stops = np.append(runs[1:], len(hit))[: len(runs)] - 1
    offset = zones["first"].to_numpy()[zone[hit[runs]]] + within[hit[runs]]
    keys = zones["key"].combine_chunks().take(pa.array(zone[hit[runs]]))
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(offset << 8 | hit[stops] - hit[runs])], names=["key", "place"]
    )


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare zones that come ordered by seed, never cutting a seed's run."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        seeds = batch.column("seed").to_numpy()
        if not len(seeds):
            continue
        if held and seeds[0] != held[-1].column("seed")[-1].as_py():
            yield _equal_strings(pa.Table.from_batches(held))
            held = []
        whole = int(np.searchsorted(seeds, seeds[-1]))
        if whole:
            yield _equal_strings(pa.Table.from_batches([*held, batch.slice(0, whole)]))
            held = []
        held.append(batch.slice(whole))
    if held:
        yield _equal_strings(pa.Table.from_batches(held))


def _repeats(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Runs of repeated 200-byte strings: ``key`` and ``place``."""
    zones = suffixes.groupBy("zone").agg(F.count("*").alias("times"), F.min(F.struct("seed", "key", "place")).alias("one"))
    whole = suffixes.join(zones.where("times > 1").select("zone"), "zone").select("key", "place")

    by_seed = zones.select("one.*").repartition("seed")
    several = by_seed.groupBy("seed").agg(F.count("*").alias("zones")).where("zones > 1").select("seed")
    partly = by_seed.join(several, "seed").groupBy("key").agg(F.collect_list(F.struct("seed", "place")).alias("zones"))
    cut = texts.join(partly, "key").mapInArrow(_zone_batches, "seed long, key long, first long, bytes binary")
    edges = cut.repartition("seed").sortWithinPartitions("seed").mapInArrow(_scan_batches, "key long, place long")
    return whole.unionByName(edges)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and the compressed text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(_key().alias("key"), "doc_id", "text")
    packed = keyed.mapInArrow(_packed_batches, f"key long, doc_id {kind}, packed binary")
    # Keys are never null.  Inner joins add this filter and outer joins don't; with it
    # in place both need the same exchange, which Spark then makes only once.
    return packed.where("key IS NOT NULL")


@dataclass
class _Level:
    batches: int
    texts: DataFrame
    suffixes: DataFrame


class SuffixIndexes:
    """The levels of all batches so far.  Their texts must stay readable."""

    def __init__(self) -> None:
        self.levels: list[_Level] = []

    def add(self, docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
        """Index a batch (``doc_id``, ``text``) and find the repeats that it brings.

        ``texts`` are the batch's packed texts, if the caller needs them too: Spark
        then moves them once.

        Returns runs of repeated 200-byte strings, in texts of this batch and in
        earlier ones that it repeats: ``key``, a hash of ``doc_id`` and ``text``, and
        ``place``, the byte where the first string starts times 256, plus the number
        of strings that follow it.
        """
        texts = texts or packed_texts(docs)
        keyed = docs.select(_key().alias("key"), "text")
        new = stored(keyed.mapInArrow(_suffix_batches, "seed long, zone long, key long, place long"), "suffixes")
        suffixes, all_texts = new, texts
        for level in self.levels:
            met = level.suffixes.join(new.select("seed").distinct(), "seed", "left_semi")
            suffixes, all_texts = suffixes.unionByName(met), all_texts.unionByName(level.texts)
        found = _repeats(suffixes, all_texts)
        self._merge(_Level(1, texts, new))
        return found

    def _merge(self, level: _Level) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            other = self.levels.pop()
            both = other.suffixes.unionByName(level.suffixes)
            both = stored(both.repartition("seed").sortWithinPartitions("seed"), "suffixes")
            level = _Level(2 * level.batches, other.texts.unionByName(level.texts), both)
        self.levels.append(level)


def _removal_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        removed, kept, sizes = [], [], []
        for packed, places in zip(batch.column("packed"), batch.column("places")):
            data, spans = unpack(packed.as_py()), []
            for place in sorted(places.as_py() or ()):
                start, end = place >> 8, (place >> 8) + (place & 0xFF) + LENGTH
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            borders = [0, *(x for span in spans for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
            sizes.append(len(data))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame, earlier: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Remove what repeats within ``docs``, or in ``earlier`` batches.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (start and end of each removed run, in
    bytes) and ``kept`` (the remaining bytes).
    """
    indexes = SuffixIndexes()
    texts = packed_texts(docs)
    runs = reduce(DataFrame.unionByName, [*map(indexes.add, earlier), indexes.add(docs, texts)])
    runs = runs.groupBy("key").agg(F.collect_list("place").alias("places"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(runs, "key", "left").mapInArrow(
        _removal_batches, f"doc_id {kind}, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    )
