"""Grouping of spelling variants: words that differ from another by one letter.

Comparing every word with every other is out of the question, and so is writing out
all one-edit neighbours over a full alphabet.  So letters are first hashed to a few
symbols.  Two words one edit apart have reduced words that are equal or one edit apart,
and a reduced word has few neighbours.  Their keys are joined with the keys of the
reduced vocabulary, and each pair that meets is then verified on its original letters.

Being neighbours is mutual, so of a reduced word's neighbours only those with a symbol
less or with a higher symbol in one place are written out.  The others are the same
pairs seen from the other word.

A word's *form* is its most frequent neighbour if that is far more frequent than the
word.  Following forms leads to the *root*.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.runtime import stored

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
LEAST_COUNT = 2
#: A form is at least so many times as frequent as the word.
DOMINANCE = 10
SYMBOLS = 6
#: Makes a number of a reduced word, modulo 2**64; any large odd number does.
_BASE = 0x9E3779B97F4A7C15


def words_in(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every run of at least ``shortest`` letters with its ``doc_id``; A-Z in lower case.

    A null or empty text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _reduced(words: pa.Array, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the rows of its words, their symbols from 1, and the places' powers."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    first = np.cumsum(sizes) - sizes
    for n in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == n)
        power = np.array([pow(_BASE, i, 2**64) for i in range(n)], np.uint64)
        yield rows, (points[first[rows][:, None] + np.arange(n)] % symbols + 1).astype(np.uint64), power


def reduced_keys(words: pa.Array, symbols: int = SYMBOLS) -> pa.Array:
    """The key of each word's reduced word."""
    keys = np.zeros(len(words), np.uint64)
    for rows, value, power in _reduced(words, symbols):
        keys[rows] = (value * power).sum(1, dtype=np.uint64)
    return pa.array(keys.view(np.int64))


def neighbour_keys(words: pa.Array, symbols: int = SYMBOLS) -> pa.Array:
    """The key of each word's reduced word, then those of its neighbours with less or higher symbols.

    Equal neighbours of a word have one key.
    """
    order, lists = [np.empty(0, np.int64)], [pa.array([], pa.list_(pa.int64()))]
    for rows, value, power in _reduced(words, symbols):
        terms = value * power
        own = terms.sum(1, dtype=np.uint64)[:, None]
        # One symbol less: those before stay, those behind move up a place.
        before = np.cumsum(terms, 1, dtype=np.uint64) - terms
        moved = value[:, 1:] * power[:-1]
        behind = np.cumsum(moved[:, ::-1], 1, dtype=np.uint64)[:, ::-1]
        fewer = before + np.pad(behind, ((0, 0), (0, 1)))
        new = np.pad(value[:, 1:] != value[:, :-1], ((0, 0), (1, 0)), constant_values=True)
        # A higher symbol in one place.
        ups = np.arange(1, symbols, dtype=np.uint64)
        higher = [own + up * power for up in ups]
        keys = np.hstack([own, fewer, *higher]).view(np.int64)
        some = np.hstack([np.ones_like(own, bool), new, *(value + up <= symbols for up in ups)])
        offsets = np.concatenate([[0], np.cumsum(some.sum(1))]).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(offsets, keys[some]))
        order.append(rows)
    return pa.concat_arrays(lists).take(pa.array(np.argsort(np.concatenate(order))))


@F.arrow_udf(T.LongType())
def _own_key(words: pa.Array) -> pa.Array:
    return reduced_keys(words)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _neighbour_keys(words: pa.Array) -> pa.Array:
    return neighbour_keys(words)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of ``vocabulary`` (word, n) one edit apart, both ways, as (word, near, near_n)."""
    own = vocabulary.select(_own_key("word").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    keys = vocabulary.select("word", "n", F.posexplode(_neighbour_keys("word")).alias("at", "key"))
    # Words with the same reduced word meet twice, others once.
    once = (F.col("at") > 0) | (F.col("word") < F.col("near"))
    edits = F.levenshtein("word", "near", 1)
    pairs = keys.join(own, "key").where(once & (edits == 1))
    way = lambda *names: F.struct(*(F.col(a).alias(b) for a, b in zip(names, ("word", "near", "near_n"))))
    return pairs.select(F.inline(F.array(way("word", "near", "near_n"), way("near", "word", "n"))))


def _with_roots(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root) of words that have a form; no chain of forms has over ``longest`` steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):  # each time, steps become twice as long
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def group_spellings(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of the column ``word``.

    Words of under ``shortest`` code points or ``least`` occurrences take no part; nulls
    neither.  ``n`` counts a word's occurrences and ``n_near`` its neighbours.  ``form``
    and its ``form_n`` are null without a neighbour ``dominance`` times as frequent; on a
    tie the form is the first in code-point order.  A word without a form is its own root.
    """
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where((F.char_length("word") >= shortest) & (F.col("n") >= least)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    far = -F.col("best.minus") >= dominance * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(far, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(far, -F.col("best.minus")).alias("form_n"),
    )
    found = stored(found, "spellings")
    # Each step to a form multiplies the count, so the highest count bounds their number.
    most = found.agg(F.max("form_n")).first()[0] or 1
    roots = _with_roots(found.where("form IS NOT NULL"), math.ceil(math.log(max(most / least, dominance), dominance)))
    joined = found.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
