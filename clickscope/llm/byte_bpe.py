"""Byte-level BPE encoding and decoding as Spark column functions.

A text is cut into pieces by the vocabulary's split pattern, and the bytes of
each piece are merged pair by pair, always the leftmost pair of lowest rank.
Both steps run on a whole Arrow batch at once:

* The split works on the character class of each byte.
* Each distinct piece is merged once.  A segment tree over its byte positions
  stores the leftmost minimum pair rank, so a merge reads the root and then
  updates two leaves and their ancestors.  Pieces of similar length share one
  array of trees and merge side by side.

Nulls encode to no ids, and empty texts too.  Special tokens are never
recognised: their strings are ordinary text.  Decoding returns the exact bytes.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.bytespans import ByteSpans, chunks

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
#: Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
#: Endings that the pattern splits off after an apostrophe.
_CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]
_NO_PAIR = np.int64(2**62)
#: Distinct pieces that a Python worker remembers before it starts afresh.
CACHED_PIECES = 500_000
#: Token ids whose bytes are gathered in one go.
DECODED_AT_ONCE = 500_000


@cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    table = np.zeros(0x110000, np.uint8)
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    kinds = np.array(first)
    table[kinds == "L"] = _LETTER
    table[kinds == "N"] = _NUMBER
    table[_WHITE_SPACE] = _BLANK
    return table


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = _classes()
    out = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        b = [data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 0x3F for k in range(4)]
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        point = np.select(
            [size == 2, size == 3],
            [(b[0] & 0x1F) << 6 | b[1], (b[0] & 0x0F) << 12 | b[1] << 6 | b[2]],
            (b[0] & 0x07) << 18 | b[1] << 12 | b[2] << 6 | b[3],
        )
        kind = table[np.minimum(point, 0x10FFFF)]
        for k in range(4):
            more = size > k
            out[lead[more] + k] = kind[more]
    return out


def piece_starts(spans: ByteSpans) -> np.ndarray:
    """Where the split pattern's pieces begin; they cover every byte."""
    data, n = spans.data, len(spans.data)
    if not n:
        return np.empty(0, np.int64)
    kind = _byte_classes(data)
    border = np.zeros(n + 1, bool)
    border[spans.offsets] = True
    cut = border.copy()
    cut[1:n] |= kind[1:] != kind[:-1]

    # White space before a word: its last character stands apart, and joins the
    # word if it is a plain space.
    word = np.flatnonzero(cut[:n] & ~border[:n] & (kind != _BLANK))
    word = word[kind[word - 1] == _BLANK]
    last = word - 1
    while (inside := (data[last] & 0xC0) == 0x80).any():
        last = last - inside
    cut[last] = True
    cut[word[data[last] == 0x20]] = False

    # An apostrophe that begins a piece takes a contraction's letters with it.
    mark = np.flatnonzero((data == 0x27) & cut[:n])
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    for end in _CONTRACTIONS:
        fits = np.ones(len(mark), bool)
        for k, letter in enumerate(end, 1):
            fits &= (padded[mark + k] == letter) & ~border[np.minimum(mark + k, n)]
        cut[mark[fits] + 1] = False
        cut[mark[fits] + 1 + len(end)] = True
    return np.flatnonzero(cut[:n])


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices of consecutive runs, run ``i`` being ``counts[i]`` from ``starts[i]``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class Vocabulary:
    """Token ranks with the look-up tables for merging and decoding."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.cumsum(self.sizes) - self.sizes
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        merges = {
            (self.ranks[token[:k]] << 32) | self.ranks[token[k:]]: rank
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        }
        self._pairs = np.array(sorted(merges), np.int64)
        self._merged = np.array([merges[p] for p in self._pairs.tolist()], np.int64)
        self._forget()

    def _forget(self) -> None:
        """Empty the memory of pieces but for the tokens themselves."""
        spans = ByteSpans(self.token_bytes, np.array([0, len(self.token_bytes)]))
        hashes = self._piece_hashes(spans, self.token_starts, self.token_starts + self.sizes)
        self._slots = {h: i for i, h in enumerate(hashes.tolist()) if self.sizes[i]}
        self._flat = np.arange(len(self.sizes), dtype=np.int32)
        self._starts = np.arange(len(self.sizes))
        self._counts = np.ones(len(self.sizes), np.int64)

    @staticmethod
    def _piece_hashes(spans: ByteSpans, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return spans.hashes(starts, ends) + (ends - starts).astype(np.uint64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair; ``_NO_PAIR`` where no token has its bytes."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        found = (self._pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self._merged[at], _NO_PAIR)

    def _merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int):
        """Token ids of pieces of up to ``width`` bytes, and how many each has."""
        m, rows = len(starts), np.arange(len(starts))
        place = np.arange(width)
        live = place < sizes[:, None]
        ids = np.full((m, width + 1), -1, np.int64)  # the last column stands for "none"
        ids[:, :width][live] = self.byte_ids[data[_ragged(starts, sizes)]]
        after = np.where(place + 1 < sizes[:, None], place + 1, width)
        before = np.broadcast_to(np.where(place > 0, place - 1, width), (m, width)).copy()
        # Leaves hold rank and position in one number: the minimum is the leftmost.
        tree = np.full((m, 2 * width), _NO_PAIR, np.int64)
        rank = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(rank < _NO_PAIR, rank * width + place, _NO_PAIR)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

        def put(r: np.ndarray, p: np.ndarray, value: np.ndarray) -> None:
            node = p + width
            tree[r, node] = value
            while node[0] > 1:  # all leaves are equally deep
                node = node >> 1
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])

        def renew(r: np.ndarray, p: np.ndarray) -> None:
            rank = self._pair_ranks(ids[r, p], ids[r, after[r, p]])
            put(r, p, np.where(rank < _NO_PAIR, rank * width + p, _NO_PAIR))

        r = rows[tree[:, 1] < _NO_PAIR]
        while len(r):
            root = tree[r, 1]
            p = root % width
            gone = after[r, p]
            ids[r, p] = root // width
            ids[r, gone] = -1
            after[r, p] = then = after[r, gone]
            inner = then < width
            before[r[inner], then[inner]] = p[inner]
            put(r, gone, np.full(len(r), _NO_PAIR))
            renew(r, p)
            earlier = before[r, p]
            inner = earlier < width
            if inner.any():
                renew(r[inner], earlier[inner])
            r = r[tree[r, 1] < _NO_PAIR]
        kept = ids[:, :width] >= 0
        return ids[:, :width][kept].astype(np.int32), kept.sum(1)

    def _learn(self, spans: ByteSpans, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Merge new pieces, those of similar length together, and remember them."""
        sizes = ends - starts
        width = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for w in np.unique(width).tolist():
            rows = np.flatnonzero(width == w)
            flat, counts = self._merge(spans.data, starts[rows], sizes[rows], w)
            first = len(self._starts)
            self._slots.update(zip(hashes[rows].tolist(), range(first, first + len(rows))))
            self._starts = np.concatenate([self._starts, len(self._flat) + np.cumsum(counts) - counts])
            self._counts = np.concatenate([self._counts, counts])
            self._flat = np.concatenate([self._flat, flat])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text."""
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for _, spans in chunks(texts):
            starts = piece_starts(spans)
            ends = np.append(starts[1:], len(spans.data))
            hashes = self._piece_hashes(spans, starts, ends)
            distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self._slots) > CACHED_PIECES:
                self._forget()
            slots = [self._slots.get(h, -1) for h in distinct.tolist()]
            new = np.flatnonzero(np.array(slots, np.int64) < 0)
            if len(new):
                self._learn(spans, distinct[new], starts[first[new]], ends[first[new]])
                slots = [self._slots[h] for h in distinct.tolist()]
            slots = np.array(slots, np.int64)[back]
            counts = self._counts[slots]
            ids.append(self._flat[_ragged(self._starts[slots], counts)])
            upto = np.concatenate([[0], np.cumsum(counts)])
            sizes.append(np.diff(upto[np.searchsorted(starts, spans.offsets)]))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of token ids; a null list is empty."""
        ids = ids.fill_null([])
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        lengths = ids.value_lengths().to_numpy(zero_copy_only=False)
        parts = []
        for k in range(0, len(flat), DECODED_AT_ONCE):
            part = flat[k : k + DECODED_AT_ONCE]
            parts.append(self.token_bytes[_ragged(self.token_starts[part], self.sizes[part])])
        data = np.concatenate([np.empty(0, np.uint8), *parts])
        upto = np.zeros(len(flat) + 1, np.int64)
        np.cumsum(self.sizes[flat], out=upto[1:])
        offsets = upto[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
        return pa.BinaryArray.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )


@cache
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


class ByteBpe:
    """Encoding and decoding columns for one vocabulary file.

    The driver reads the file, about 1 MB, and sends it to the executors.
    ``path`` defaults to the 50k vocabulary in the folder ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        with open(path, "rb") as file:
            sent = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def encode(texts: pa.Array) -> pa.Array:
            return _vocabulary(sent.value).encode(texts)

        @F.arrow_udf(T.BinaryType())
        def decode(ids: pa.Array) -> pa.Array:
            return _vocabulary(sent.value).decode(ids)

        self._encode, self._decode = encode, decode
        #: For functions that run on the executors: gives the vocabulary there.
        self.vocabulary = lambda: _vocabulary(sent.value)

    def encode(self, text: Column | str) -> Column:
        """Token ids of a string column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes of a column of token ids; cast to string for text."""
        return self._decode(ids)
