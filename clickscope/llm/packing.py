"""Packing token ids into training sequences of one length.

Documents are tokenized, cut into pieces of at most a sequence, without loss,
and packed best-fit-decreasing: from the longest piece to the shortest, each
goes to the fullest sequence that still has room for it.  A segment tree over
the possible free spaces finds that sequence in logarithmic time.

Each task packs its own documents, some million bytes at a time, so memory is
bounded and nothing is shuffled; only the last few sequences of a round are less
than full.

Defined results: null and empty texts have no tokens and appear in no sequence.
Repeated documents are packed as often as they come.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickscope.llm.byte_bpe import ByteBpe, Vocabulary
from clickscope.llm.bytespans import chunks

SEQUENCE_TOKENS = 2048
#: Bytes of text that are tokenized and packed together.
ROUND_BYTES = 4_000_000

SCHEMA = """
    sequence_id long, ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<{id}>, doc_offsets array<int>
"""


class _FreeSpaces:
    """A segment tree over free spaces 0 .. size, with the sequences that have each."""

    def __init__(self, size: int):
        self.width = 1 << size.bit_length()
        self.some = [False] * (2 * self.width)
        self.sequences: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, sequence: int, space: int) -> None:
        self.sequences[space].append(sequence)
        node = space + self.width
        while node and not self.some[node]:
            self.some[node] = True
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """The sequence with the smallest space of at least ``least``, and that space."""
        node = least + self.width
        if not self.some[node]:
            while node & 1 or not self.some[node + 1]:  # up, until a right neighbour has some
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.width:  # down, to the leftmost leaf
                node = 2 * node + (not self.some[2 * node])
        space = node - self.width
        sequence = self.sequences[space].pop()
        if not self.sequences[space]:
            self.some[node] = False
            while node > 1 and not self.some[node ^ 1]:
                node >>= 1
                self.some[node] = False
        return sequence, space


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """The sequence of each piece, and the number of sequences."""
    spaces, out, n = _FreeSpaces(size), np.empty(len(lengths), np.int64), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        sequence, space = spaces.take(length) or (n, size)
        n += sequence == n
        out[piece] = sequence
        spaces.put(sequence, space - length)
    return out, n


def _unsigned(largest: int) -> type:
    """The number type of 2 bytes, or of 4 if ``largest`` needs them."""
    return np.uint16 if largest < 2**16 else np.uint32


def pack(doc_ids: pa.Array, ids: pa.ListArray, size: int, padding: int, first_id: int = 0, last_token: int = 0) -> pa.RecordBatch:
    """Pack one round of documents; ``padding`` fills the ends of the sequences.

    ``last_token`` is the highest id of the vocabulary.
    """
    counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    pieces = -(-counts // size)
    doc = np.repeat(np.arange(len(counts)), pieces)
    offset = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
    length = np.minimum(counts[doc] - offset, size)
    source = (np.cumsum(counts) - counts)[doc] + offset

    sequence, n = best_fit_decreasing(length, size)
    order = np.argsort(sequence, kind="stable")
    doc, offset, length, source, sequence = (x[order] for x in (doc, offset, length, source, sequence))
    upto = np.cumsum(length)
    border = np.searchsorted(sequence, np.arange(n + 1))
    filled = np.concatenate([[0], upto])[border]
    at = sequence * size + upto - length - filled[sequence]
    within = np.arange(upto[-1] if len(upto) else 0) - np.repeat(upto - length, length)
    place = np.repeat(at, length) + within
    matrix = np.full(n * size, padding, _unsigned(max(padding, last_token)))
    matrix[place] = flat[np.repeat(source, length) + within]
    positions = np.zeros(n * size, _unsigned(size - 1))
    positions[place] = within

    # Cumulative lengths begin with 0, so each sequence has one more than it has pieces.
    ends = (at + length) % size
    ends[ends == 0] = size
    cumulative = np.insert(ends, border[:-1], 0)
    rows = lambda values: pa.array([v.tobytes() for v in values.reshape(n, size)], pa.binary())
    lists = lambda borders, values: pa.ListArray.from_arrays(borders.astype(np.int32), values)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first_id + np.arange(n)),
            rows(matrix),
            rows(positions),
            lists(border + np.arange(n + 1), pa.array(cumulative.astype(np.int32))),
            lists(border, doc_ids.take(pa.array(doc))),
            lists(border, pa.array(offset.astype(np.int32))),
        ],
        names=["sequence_id", "ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"],
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Callable[[], Vocabulary], size: int, padding: int
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 33
    for batch in batches:
        for row, spans in chunks(batch.column(1), size=ROUND_BYTES):
            part = batch.slice(row, len(spans.offsets) - 1)
            known = vocabulary()
            packed = pack(part.column(0), known.encode(part.column(1)), size, padding, next_id, len(known.sizes) - 1)
            next_id += len(packed)
            yield packed


def pack_documents(docs: DataFrame, bpe: ByteBpe, size: int = SEQUENCE_TOKENS, padding: int = 50256) -> DataFrame:
    """One row per packed sequence of ``size`` tokens.

    ``ids`` and ``position_ids`` are rows of the id and position matrices: little-endian
    unsigned numbers of 2 bytes, or 4 if the vocabulary, ``padding`` or ``size`` needs them.  Positions start
    again at 0 with each piece.  ``cu_seqlens`` are the pieces' cumulative lengths;
    ``doc_ids`` and ``doc_offsets`` say which tokens of which document a piece holds.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    vocabulary = bpe.vocabulary
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack_batches(batches, vocabulary, size, padding), SCHEMA.format(id=kind)
    )
