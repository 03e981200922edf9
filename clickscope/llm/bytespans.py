"""Vectorized work on the UTF-8 bytes of an Arrow string column.

The text operators look at every byte of every document, which is too much for
per-word Python.  They take the column's own byte buffer instead, find the word
boundaries of a whole batch at once and hash any substring in constant time
from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the five ASCII control characters that count as white space.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Bytes of letters and digits; all bytes of characters beyond ASCII count as such.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

#: Rows are worked on in runs of about so many bytes, which keeps the 64-bit
#: arrays that belong to them small.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)
_powers: dict[int, np.ndarray] = {}


def _power_table(factor: int, n: int) -> np.ndarray:
    """``factor`` to the powers 0 .. n - 1, modulo 2**64; grown on demand and kept."""
    table = _powers.get(factor)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), factor, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[factor] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits (in place)."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` gets the hash of any run of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of values; equal runs give equal hashes."""
    h = sums[ends] - sums[starts]
    h *= _power_table(_INVERSE, len(sums))[starts]
    return mix(h)


class ByteSpans:
    """The bytes of consecutive texts, with hashes of arbitrary substrings.

    ``data`` holds the texts back to back; text ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``.  ``fold_case`` hashes ``A``-``Z`` like
    ``a``-``z``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        self.data, self.offsets = data, offsets
        self._values = _FOLDED if fold_case else _EXACT
        self._sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each substring; equal bytes give equal hashes."""
        if self._sums is None:
            self._sums = running_sums(self._values[self.data])
        return run_hashes(self._sums, starts, ends)

    def words(self, kind: np.ndarray = ~BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all runs of bytes of a ``kind``, and the text each is in."""
        solid = np.empty(len(self.data) + 2, bool)
        solid[0] = solid[-1] = False
        solid[1:-1] = kind[self.data]
        starts = np.flatnonzero(solid[1:] & ~solid[:-1])
        ends = np.flatnonzero(~solid[1:] & solid[:-1])
        # A word that runs over the border of two texts is cut there.
        borders = self.offsets[1:-1]
        borders = np.unique(borders[(borders > 0) & (borders < len(self.data))])
        borders = borders[solid[borders] & solid[borders + 1]]
        if len(borders):
            starts = np.sort(np.concatenate([starts, borders]))
            ends = np.sort(np.concatenate([ends, borders]))
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def characters(self, positions: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Offsets in code points, within their texts, of positions in bytes."""
        upto = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=upto[1:])
        return upto[positions] - upto[self.offsets[texts]]


def windows(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text each, and their first words."""
    n = max(len(hashes) - size + 1, 0)
    first = np.flatnonzero(texts[:n] == texts[size - 1 :][:n]) if n else np.empty(0, np.int64)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[first + k]
    return mix(out), first


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data, offsets


def chunks(
    texts: pa.Array | pa.ChunkedArray, fold_case: bool = False, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, ByteSpans]]:
    """Runs of whole texts of about ``size`` bytes, each with its first row's number."""
    if not len(texts):
        return
    data, offsets = byte_view(texts)
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), n)
        lo, hi = offsets[row], offsets[stop]
        yield row, ByteSpans(data[lo:hi], offsets[row : stop + 1] - lo, fold_case)
        row = stop
