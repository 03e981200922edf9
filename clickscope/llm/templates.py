"""Benchmark decontamination by question templates.

A benchmark question leaks even when its numbers, names and units were changed.
Both sides are therefore turned into templates: each number, name and unit
becomes a placeholder of its type, a slot, and all other words stay, in lower
case.  Windows of eight template words are hash-joined.  A document holds an
item when a run of matching windows covers 13 words, or the whole of a shorter
item, and the slots agree: one value in the item always stands for one value
in the document.

Capitals don't always tell names: they also begin sentences, and headings or whole
texts can be capitalised.  Each text is therefore read in three ways, and one
reading that matches is enough:

* word for word, in any case;
* names are the capitalised words that the benchmark never writes in lower case;
* names are the capitalised words within sentences, also where they begin others.

A number may hold points and commas, as in 1,200 or 2.5.  A window needs at
least five plain words to count.  Items without such a window, short ones and mere
arithmetic, are found where a document holds all of their words in a row.

Defined results: null and empty texts match nothing, nor do items without a
letter or digit.  An item of one word is found wherever that word stands.  Repeated documents or items repeat nothing: there is one row
for each ``doc_id`` and ``item_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.bytespans import ALPHANUMERIC, ByteSpans, chunks, mix, run_hashes, running_sums, windows
from clickscope.runtime import stored

WINDOW = 8
MIN_PLAIN = 5
MIN_WORDS = 13
#: Window hashes of the benchmark that are sent to the executors at once, at
#: most 16 MB.  A larger benchmark takes several passes.
HASHES_AT_ONCE = 2_000_000

#: Words that name a unit when they follow a number.
UNITS = """
    mm cm m km in inch inches ft foot feet yard yards mile miles meter meters metre metres
    mg g kg t oz lb lbs gram grams ton tons tonne tonnes pound pounds ounce ounces
    ml l liter liters litre litres gallon gallons cup cups
    s sec second seconds min minute minutes h hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros usd eur percent degree degrees mph kmh w kw v a hz
""".split()
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_DIGIT = np.array([chr(b).isdigit() and b < 0x80 for b in range(256)])
_GLUE = np.isin(np.arange(256), [*b" \t\v\f\r\"'()[],;:-"])


def _word_hash(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return ByteSpans(data, np.array([0, len(data)])).hashes(ends - [len(w) for w in words], ends)


_UNIT_HASHES = np.sort(_word_hash(UNITS))


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _whole_numbers(spans: ByteSpans) -> ByteSpans:
    """The same texts with numbers such as 1,200 or 2.5 as one word each."""
    data = spans.data
    mark = np.flatnonzero((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C)) + 1
    mark = mark[_DIGIT[data[mark - 1]] & _DIGIT[data[mark + 1]]]
    mark = mark[~np.isin(mark, spans.offsets) & ~np.isin(mark + 1, spans.offsets)]
    data = data.copy()
    data[mark] = 0xFF  # Never part of UTF-8, and counts as a letter.
    return ByteSpans(data, spans.offsets)


def _folded(spans: ByteSpans) -> ByteSpans:
    """The same texts, word for word, without differences of case in any alphabet."""
    raw = spans.data.tobytes()
    texts = [
        raw[a:b].decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
        for a, b in pairwise(spans.offsets.tolist())
    ]
    return ByteSpans(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def _capitalised(data: np.ndarray, starts: np.ndarray, folded: np.ndarray, folded_starts: np.ndarray) -> np.ndarray:
    """Whether folding changes the first character of each word."""
    lead = data[starts]
    changed = lead != folded[folded_starts]
    for k, least in enumerate((0xC0, 0xE0, 0xF0), 1):
        ours, theirs = np.minimum(starts + k, len(data) - 1), np.minimum(folded_starts + k, len(folded) - 1)
        changed |= (lead >= least) & (data[ours] != folded[theirs])
    return changed


def _named(own: np.ndarray, texts: np.ndarray, capital: np.ndarray, name: np.ndarray) -> np.ndarray:
    """The capitalised words that are a ``name`` somewhere in their text and never in lower case there."""
    key = mix(own + texts.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    names, small = np.unique(key[name]), key[~capital]
    names = np.setdiff1d(names, small[_within(small, names)])
    return capital & _within(key, names)


def template(spans: ByteSpans, common: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Each word's value in every reading and whether it is plain there, its own hash, and the text it is in.

    ``common`` holds the sorted hashes of words that are no names.
    """
    spans = _whole_numbers(spans)
    starts, ends, texts = spans.words(ALPHANUMERIC)
    if not len(starts):
        return [], np.empty(0, np.uint64), texts
    data = spans.data
    folded = _folded(spans)
    folded_starts, folded_ends, _ = folded.words(ALPHANUMERIC)
    own = folded.hashes(folded_starts, folded_ends)
    number = _DIGIT[data[starts]]
    follows = np.zeros(len(starts), bool)
    follows[1:] = texts[1:] == texts[:-1]
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = number[:-1]
    unit = after_number & follows & _within(own, _UNIT_HASHES)

    capital = _capitalised(data, starts, folded.data, folded_starts)
    name = np.flatnonzero(capital & follows)
    # Within a sentence, only spaces and light punctuation stand before a word.
    stops = np.concatenate([[0], np.cumsum(~_GLUE[data] & ~ALPHANUMERIC[data])])
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    name = name[(stops[starts[name]] == stops[ends[name - 1]]) & (breaks[starts[name]] == breaks[ends[name - 1]])]

    readings = [(own, ~(unit | number))]
    within = np.zeros(len(starts), bool)
    within[name] = True
    for names in (capital & ~_within(own, common), within | _named(own, texts, capital, name)):
        value = own.copy()
        value[names] = _NAME
        value[unit] = _UNIT
        value[number] = _NUMBER
        readings.append((value, value > _UNIT))
    return readings, own, texts


def _lower_case_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, spans in chunks(batch.column(0)):
            folded = _folded(spans)
            (starts, _, _), (folded_starts, folded_ends, _) = spans.words(ALPHANUMERIC), folded.words(ALPHANUMERIC)
            if len(starts):
                small = ~_capitalised(spans.data, starts, folded.data, folded_starts)
                found = np.unique(folded.hashes(folded_starts[small], folded_ends[small]))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["word"])


def common_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of all words that the texts write in lower case, eight bytes for each."""
    found = texts.select("text").mapInArrow(_lower_case_words, "word long").distinct().toPandas()
    return np.sort(found["word"].to_numpy(np.int64).view(np.uint64))


def _countable(reading: int, value: np.ndarray, plain: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of all windows with enough plain words."""
    found, first = windows(value, texts, WINDOW)
    found += np.uint64(reading)
    upto = np.concatenate([[0], np.cumsum(plain)])
    keep = upto[first + WINDOW] - upto[first] >= MIN_PLAIN
    return found[keep], first[keep]


def _window_batches(
    batches: Iterator[pa.RecordBatch], common: np.ndarray, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """All countable windows of (id, text) batches, or only those in ``wanted``."""
    for batch in batches:
        for row, spans in chunks(batch.column(1)):
            readings, own, texts = template(spans, common)
            for reading, (value, plain) in enumerate(readings):
                found, first = _countable(reading, value, plain, texts)
                if wanted is not None:
                    keep = _within(found, wanted)
                    found, first = found[keep], first[keep]
                if not len(found):
                    continue
                begins = np.searchsorted(texts, texts[first])
                inside = first[:, None] + np.arange(WINDOW)
                slot = value[inside] <= _UNIT
                offsets = np.concatenate([[0], np.cumsum(slot.sum(1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + texts[first])),
                        pa.array(np.full(len(found), reading, np.int32)),
                        pa.array(found.view(np.int64)),
                        pa.array((first - begins).astype(np.int32)),
                        pa.ListArray.from_arrays(offsets, pa.array(own[inside][slot].view(np.int64))),
                    ],
                    names=["id", "reading", "window", "at", "slots"],
                )


def template_windows(texts: DataFrame, common: np.ndarray, wanted: np.ndarray | None = None) -> DataFrame:
    """``id``, ``reading``, ``window`` (hash), ``at`` (first word) and ``slots`` (hashes of the values)."""
    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        lambda batches: _window_batches(batches, common, wanted),
        f"id {kind}, reading int, window long, at int, slots array<long>",
    )


def _whole_batches(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The word sequences of (id, text) batches for texts without a countable window."""
    for batch in batches:
        for row, spans in chunks(batch.column(1)):
            readings, own, texts = template(spans, common)
            if not readings:
                continue
            _, first = _countable(0, *readings[0], texts)
            starts = np.flatnonzero(np.diff(texts, prepend=-1))
            ends = np.append(starts[1:], len(texts))
            short = ~np.isin(texts[starts], texts[first])
            starts, ends = starts[short], ends[short]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row + texts[starts])),
                    pa.array(run_hashes(running_sums(own), starts, ends).view(np.int64)),
                    pa.array(own[starts].view(np.int64)),
                    pa.array((ends - starts).astype(np.int32)),
                ],
                names=["item_id", "words", "opening", "length"],
            )


def _held_batches(
    batches: Iterator[pa.RecordBatch], common: np.ndarray, wanted: np.ndarray, openings: np.ndarray, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    """The ``wanted`` word sequences that (id, text) batches hold, once for each text."""
    for batch in batches:
        for row, spans in chunks(batch.column(1)):
            _, own, texts = template(spans, common)
            sums, opening = running_sums(own), np.flatnonzero(_within(own, openings))
            for length in lengths:
                first = opening[opening + length <= len(own)]
                first = first[texts[first] == texts[first + length - 1]]
                found = run_hashes(sums, first, first + length)
                keep = _within(found, wanted)
                held = np.unique(np.stack([texts[first[keep]].astype(np.uint64), found[keep]]), axis=1)
                if held.size:
                    ids = batch.column(0).take(pa.array(row + held[0].astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(held[1].view(np.int64))], names=["doc_id", "words"])


def _hold_whole(docs: DataFrame, benchmark: DataFrame, common: np.ndarray) -> DataFrame | None:
    """The documents that hold items without a countable window, if there are such items."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    whole = benchmark.select("item_id", "text").mapInArrow(
        lambda batches: _whole_batches(batches, common), f"item_id {kind}, words long, opening long, length int"
    )
    whole = stored(whole, "short-items")
    sorted_hashes = lambda rows, name: np.sort(rows.toPandas()[name].to_numpy(np.int64).view(np.uint64))
    lengths = sorted(r["length"] for r in whole.select("length").distinct().collect())
    if not lengths:
        return None
    openings = sorted_hashes(whole.select("opening").distinct(), "opening")
    hashes = whole.select("words").distinct()
    passes = -(-hashes.count() // HASHES_AT_ONCE)
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = None
    for k in range(passes):
        wanted = sorted_hashes(hashes.where(F.pmod("words", F.lit(passes)) == k), "words")
        found = docs.select("doc_id", "text").mapInArrow(
            lambda batches, wanted=wanted: _held_batches(batches, common, wanted, openings, lengths), f"doc_id {kind}, words long"
        )
        held = found if held is None else held.unionByName(found)
    return held.join(whole, "words").select("doc_id", "item_id").distinct().select(
        "doc_id", "item_id", F.lit(1).cast("long").alias("n_windows"), F.lit(1.0).alias("share"), F.lit(False).alias("changed")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold a benchmark item, perhaps with other slot values.

    Returns ``doc_id``, ``item_id``, ``n_windows`` (that match), ``share`` (of the
    item's windows) and ``changed`` (whether a slot has another value).  An item
    without a countable window counts as one window.
    """
    common = common_words(benchmark)
    items = template_windows(benchmark.select("item_id", "text"), common).dropDuplicates(["id", "reading", "at"])
    items = stored(items, "item-windows")
    hashes = items.select("window").distinct()
    passes = -(-hashes.count() // HASHES_AT_ONCE)
    found = None
    for k in range(max(passes, 1)):
        part = hashes.where(F.pmod("window", F.lit(max(passes, 1))) == k)
        wanted = np.sort(part.toPandas()["window"].to_numpy(np.int64).view(np.uint64))
        hits = template_windows(docs.select("doc_id", "text"), common, wanted)
        found = hits if found is None else found.unionByName(hits)

    sizes = items.groupBy("id", "reading").agg(F.count("*").alias("item_windows"))
    pairs = found.alias("d").join(items.alias("i"), ["reading", "window"])
    runs = pairs.groupBy(
        F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), "reading", (F.col("d.at") - F.col("i.at")).alias("shift")
    ).agg(
        F.countDistinct("i.at").alias("n_windows"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("doc"))))).alias("values"),
    )
    agree = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item"])))
    changed = F.exists("values", lambda v: v["item"] != v["doc"])
    needed = F.least(F.lit(MIN_WORDS - WINDOW + 1), F.col("item_windows"))
    same_item = runs["item_id"].eqNullSafe(sizes["id"]) & (runs["reading"] == sizes["reading"])
    runs = runs.join(sizes, same_item).where(agree & (F.col("n_windows") >= needed))
    best = F.max(F.struct("n_windows", (~changed).alias("same"), "item_windows"))
    found = runs.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id",
        "item_id",
        F.col("best.n_windows").alias("n_windows"),
        (F.col("best.n_windows") / F.col("best.item_windows")).alias("share"),
        (~F.col("best.same")).alias("changed"),
    )
    whole = _hold_whole(docs, benchmark, common)
    return found if whole is None else found.unionByName(whole)
