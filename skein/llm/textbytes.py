"""Vectorised work on the UTF-8 bytes of Arrow text columns.

The texts of a batch lie end to end in one Arrow buffer.  Viewing that buffer
as a numpy array lets a task hash every substring of a given length, or every
word, with a few array operations instead of a Python loop per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes handled at once; bounds a task's memory whatever the length of a text.
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: all texts as one byte array, text ``i`` being
    ``data[offsets[i]:offsets[i + 1]]``.  A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


@lru_cache(maxsize=4)
def _tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random 64-bit value per byte, and powers of the base and its inverse."""
    values = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=_U64)
    powers = [np.multiply.accumulate(np.concatenate([np.ones(1, _U64), np.full(n, base, _U64)]))
              for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return values, powers[0], powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> _U64(31))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(32))


class SubstringHashes:
    """64-bit hashes of any substrings of ``data`` in constant time each.

    Equal substrings have equal hashes wherever they stand, in every task."""

    def __init__(self, data: np.ndarray):
        size = max(PIECE_BYTES + 4096, 1 << max(len(data), 1).bit_length())
        values, powers, self._inverse = _tables(size if len(data) > PIECE_BYTES + 4096 else PIECE_BYTES + 4096)
        self._sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(values[data] * powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(_U64))

    def every(self, length: int) -> np.ndarray:
        """Hash of ``data[i:i + length]`` for every ``i``."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, _U64)
        return mixed((self._sums[length:] - self._sums[:n]) * self._inverse[:n] + _U64(length))


def whole_texts(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts ``i`` to ``j`` of at most about
    :data:`PIECE_BYTES` together; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE_BYTES, "right")) - 1)
        yield i, j
        i = j


def pieces(offsets: np.ndarray, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """Like :func:`whole_texts`, with the bytes ``(i, j, start, end)`` of each
    run, but a text above the limit is cut into pieces that overlap."""
    for i, j in whole_texts(offsets):
        start, end = int(offsets[i]), int(offsets[j])
        while end - start > PIECE_BYTES:
            yield i, j, start, start + PIECE_BYTES
            start += PIECE_BYTES - overlap
        yield i, j, start, end


def word_spans(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every word: a stretch of ``solid`` bytes that
    ends where they do, or where its text does."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.append(True, ~solid[:-1])[:len(data)], np.append(~solid[1:], True)[:len(data)]
    starts = np.flatnonzero(solid & (before | cut[:-1]))
    ends = np.flatnonzero(solid & (after | cut[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive word hashes."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, _U64)
    for k in range(width):
        out = mixed(out + words[k:k + n] + _U64(k))
    return out


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
