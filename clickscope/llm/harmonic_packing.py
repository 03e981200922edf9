"""Harmonic packing of token ids into training sequences.

Pieces of documents are sorted into classes by how many of them fill a sequence:
class ``k`` holds pieces of about a ``k``-th of a sequence, and its sequences get
exactly ``k`` pieces each.  Pieces below the smallest class follow one another in
sequences of their own, the last class.  No piece is ever compared with another, so
a worker needs one open sequence a class, and workers need not know of each other.

Documents may be cut: what is left of one beyond whole sequences gives a piece of
exactly the next class, unless it nearly fills its own, and so on until the last
class.  When a worker's input ends, the pieces in sequences that are still open
follow one another, the longest first.  The very last tokens fill sequences whose
lengths are powers of two, which need no padding.

Defined results: a null or empty text has only the token that ends each document.
Strings of special tokens are ordinary text.  Repeated documents are packed as
often as they come.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickscope.llm.byte_bpe import VOCABULARY_FILE

SEQUENCE_TOKENS = 2048
#: The last class has pieces of which more than the number of the class before fit.
CLASSES = 16
#: A piece stays whole if it leaves less than this part of its place free.
SLACK = 1 / 64
#: Sequences that leave a worker together.
ROWS_AT_ONCE = 1024
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = """
    sequence_id long, ids binary, n_tokens int, doc_ids array<{id}>, starts array<long>,
    lengths array<int>, offsets array<int>, doc_tokens array<long>
"""


class Piece(NamedTuple):
    """Some ids of a document: where they start in it, and how many it has."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int


def cut_rest(length: int, size: int, classes: int = CLASSES, slack: float = SLACK) -> list[tuple[int, int]]:
    """The pieces, as (class, length), of what is left of a document beyond whole sequences."""
    pieces = []
    while length > size // (classes - 1):
        k = size // length
        if size // k - length <= slack * (size // k):
            return [*pieces, (k, length)]
        pieces.append((k + 1, size // (k + 1)))
        length -= size // (k + 1)
    return [*pieces, (classes, length)] if length else pieces


class HarmonicPacker:
    """Packs the documents of one worker; each method gives the sequences that it fills."""

    def __init__(self, size: int = SEQUENCE_TOKENS, classes: int = CLASSES, slack: float = SLACK):
        self.size, self.classes = size, classes
        self.cuts = cache(lambda length: cut_rest(length, size, classes, slack))
        self.open: list[list[Piece]] = [[] for _ in range(classes)]
        self.row: list[Piece] = []
        self.room = size

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        n = len(ids)
        whole = n - n % self.size
        for start in range(0, whole, self.size):
            yield [Piece(doc_id, start, ids[start : start + self.size], n)]
        start = whole
        for k, length in self.cuts(n - whole):
            # Copied, so that an open sequence doesn't hold whole documents in memory.
            piece = Piece(doc_id, start, ids[start : start + length].copy(), n)
            start += length
            if k == self.classes:
                yield from self._follow(piece)
                continue
            self.open[k].append(piece)
            if len(self.open[k]) == k:
                yield self.open[k]
                self.open[k] = []

    def _follow(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put a piece behind the one before, cut where the sequence ends."""
        doc_id, start, ids, n = piece
        while len(ids):
            self.row.append(Piece(doc_id, start, ids[: self.room], n))
            start, ids, taken = start + self.room, ids[self.room :], len(self.row[-1].ids)
            self.room -= taken
            if not self.room:
                yield self.row
                self.row, self.room = [], self.size

    def finish(self) -> Iterator[list[Piece]]:
        for piece in sorted((p for row in self.open for p in row), key=lambda p: -len(p.ids)):
            yield from self._follow(piece)
        rest, used = self.row, self.size - self.room
        self.open, self.row = [[] for _ in range(self.classes)], []
        while used:
            self.room = 1 << used.bit_length() - 1
            used -= self.room
            row, rest = rest, []
            for piece in row:
                if not self.room:
                    rest.append(piece)
                    continue
                head, tail = piece.ids[: self.room], piece.ids[self.room :]
                self.row.append(piece._replace(ids=head))
                self.room -= len(head)
                if len(tail):
                    rest.append(piece._replace(start=piece.start + len(head), ids=tail))
            yield self.row
            self.row = []
        self.room = self.size


def _batch(rows: list[list[Piece]], first_id: int, size: int, padding: int, schema: pa.Schema) -> pa.RecordBatch:
    def ids(row: list[Piece]) -> bytes:
        used = np.concatenate([p.ids for p in row]).astype("<u4")
        padded = len(used) if len(used).bit_count() == 1 else size
        return np.pad(used, (0, padded - len(used)), constant_values=padding).tobytes()

    lengths = [[len(p.ids) for p in row] for row in rows]
    columns = [
        range(first_id, first_id + len(rows)),
        [ids(row) for row in rows],
        [sum(x) for x in lengths],
        [[p.doc_id for p in row] for row in rows],
        [[p.start for p in row] for row in rows],
        lengths,
        [[0, *np.cumsum(x[:-1]).tolist()] for x in lengths],
        [[p.doc_tokens for p in row] for row in rows],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


@cache
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack_harmonically(
    docs: DataFrame, path: str | None = None, end: int = 1, padding: int = 50256, size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per packed sequence of at most ``size`` tokens.

    ``ids`` are little-endian unsigned numbers of 4 bytes, padded with ``padding`` to
    ``size`` unless their number is a power of two; ``n_tokens`` counts them without
    padding.  The lists describe the pieces in order: the document, where the piece starts
    in its ids, its length, its place in the sequence, and how many ids the document
    has.  Each document's ids end with ``end``.  ``path`` names the file of token ranks.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = StructType.fromDDL(SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString()))
    schema = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer, next_id = _encoding(sent.value), HarmonicPacker(size), TaskContext.get().partitionId() << 33
        rows: list[list[Piece]] = []

        def filled() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                    yield from packer.add(doc_id, np.append(ids, np.uint32(end)))
            yield from packer.finish()

        for row in filled():
            rows.append(row)
            if len(rows) == ROWS_AT_ONCE:
                yield _batch(rows, next_id, size, padding, schema)
                next_id, rows = next_id + len(rows), []
        if rows:
            yield _batch(rows, next_id, size, padding, schema)

    return docs.select("doc_id", "text").mapInArrow(run, kind)
