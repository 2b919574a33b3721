"""Words of Arrow text columns as NumPy arrays: positions and 64-bit hashes, a slice of rows at a time.

A word is a run of bytes other than space and the control characters 9 to 13.
Working on a column's buffer keeps the cost per word to a few array passes,
and slices of bounded size keep memory independent of batch and text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
"""Text handled at once; a longer text is a slice of its own."""

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(n: int, seed: int) -> np.ndarray:
    """The first n of a fixed sequence of pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE = numbers(256, 1) | np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_PLACE = [numbers(1024, 2)]


def _place(n: int) -> np.ndarray:
    """Multipliers of the places in a word, at least n of them."""
    if n > len(_PLACE[0]):
        _PLACE[0] = numbers(2 * n, 2)
    return _PLACE[0]


@dataclass
class Words:
    """Words of some rows. Positions are bytes within ``data``; ``row_starts`` has one entry more than rows."""

    data: np.ndarray
    row_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    """Per row, and once at the end: how many words come before it."""

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
        at = place + np.repeat(self.starts, lengths)
        values = (_BYTE_FOLDED if fold_case else _BYTE)[self.data[at]] * _place(int(lengths.max()))[place]
        return mix(np.add.reduceat(values, ends - lengths) + lengths.astype(np.uint64))

    def rows(self) -> np.ndarray:
        """Row number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the start of each row in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), starts


def row_slices(starts: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive slices of at most ``max_bytes``, or of one row that is longer."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + max_bytes, "right")) - 1)
        yield row, min(end, rows)
        row = end


def split_words(data: np.ndarray, row_starts: np.ndarray) -> Words:
    """Find the words of rows that lie one after the other in ``data``."""
    begin = int(row_starts[0])
    data, row_starts = data[begin : int(row_starts[-1])], row_starts - begin
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = row_starts[(row_starts > 0) & (row_starts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, row_starts, starts, ends, np.searchsorted(starts, row_starts))


def word_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column: first row, row after the last, and their words, slice by slice."""
    data, starts = text_buffer(texts)
    for a, b in row_slices(starts, max_bytes):
        yield a, b, split_words(data, starts[a : b + 1])


_STEP = np.uint64(0xD6E8FEB86659FD93)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the step between places, and of its inverse modulo 2**64."""
    if n >= len(_POWERS[0]):
        for k, base in enumerate((_STEP, _inverse(_STEP))):
            steps = np.full(2 * n + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][: n + 1], _POWERS[1][: n + 1]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries; entry i stands for places i to i + size - 1."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: n - size + 1])
