"""Array routines on whole batches of text: word bounds, range fingerprints, repeated windows.

A fingerprint of symbols ``x[a:b]`` is a polynomial in an odd constant over 64-bit random codes,
taken from one prefix sum, so any range costs the same. Texts are treated as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(32)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, 1 << 20), pow(_BASE, sign, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> _SHIFT)
    x *= _STEP
    x ^= x >> _SHIFT
    return x


class Ranges:
    """Fingerprints of ranges of a symbol sequence."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(1, len(codes)), out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        inverse = _power(-1, len(self.sums))
        return mix((self.sums[stop] - self.sums[start]) * inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of every window of ``length`` symbols."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * _power(-1, n))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``, for arrays that stay in cache.

    Yields first row, row after the last, the bytes, and the row bounds within them. A null text
    is empty. A longer single text is one slice.
    """
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, bounds, values = column.buffers()
    bounds = np.frombuffer(bounds, width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, stop, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def list_rows(column: pa.ListArray, first: int, stop: int, *names: str) -> tuple[np.ndarray, ...]:
    """Row of each list element between two rows, and the named fields of the elements."""
    part = column.slice(first, stop - first)
    counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    items = part.flatten()
    rows = np.repeat(np.arange(stop - first), counts)
    return rows, *(items.field(name).to_numpy(zero_copy_only=False) for name in names)


# Bytes that separate words: the space and the ASCII controls from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Bytes outside words of letters and digits: all ASCII but 0-9 and a-z (and A-Z, lower-cased first).
SYMBOLS = np.zeros(256, bool)
SYMBOLS[:0x80] = True
SYMBOLS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's bounds within the list of words."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[bounds] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[bounds[bounds > 0] - 1] = False
    stop = np.flatnonzero(inside & ~after) + 1
    return start, stop, np.searchsorted(start, bounds)


def word_codes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """One 64-bit code for each word."""
    return Ranges(byte_codes(data)).of(start, stop) | np.uint64(1)


def sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in every window of ``width`` values."""
    step = 1
    while step * 2 <= width:
        a = np.minimum(a[:-step], a[step:])
        step *= 2
    rest = width - step
    return np.minimum(a[: len(a) - rest], a[rest:]) if rest else a


def grouped_windows(
    ranges: Ranges, bounds: np.ndarray, window: int, longest: int = 1 << 40
) -> tuple[np.ndarray, ...]:
    """Cut all windows of ``window`` symbols that lie in one row into runs with the same key.

    A window's key is the smallest fingerprint of the half-length pieces in it, so equal windows
    have equal keys wherever they stand. Neighbouring windows mostly share theirs, so there are
    about 13 times fewer runs than windows of 50. Returns first window, number of windows, key,
    and the fingerprint of all symbols that the run's windows cover. Runs over ``longest`` windows,
    as in a text that repeats one symbol, are cut into several.
    """
    piece = (window + 1) // 2
    pieces = ranges.windows(piece)
    n = len(ranges.sums) - window
    if n <= 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    key = sliding_min(pieces, window - piece + 1)
    # the last window - 1 starts of each row have no whole window
    marks = np.zeros(n + 1, np.int32)
    late = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    np.add.at(marks, np.minimum(late, n), 1)
    np.add.at(marks, np.minimum(bounds[1:], n), -1)
    whole = np.cumsum(marks[:-1]) == 0
    new = whole.copy()
    new[1:] &= (key[1:] != key[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= (key[1:] != key[:-1]) | ~whole[1:]
    start = np.flatnonzero(new)
    stop = np.flatnonzero(last) + 1
    if len(start) and (parts := (stop - start + longest - 1) // longest).max() > 1:
        end = np.repeat(stop, parts)
        start = np.repeat(start, parts) + longest * (np.arange(len(end)) - np.repeat(np.cumsum(parts) - parts, parts))
        stop = np.minimum(start + longest, end)
    return start, stop - start, key[start], ranges.of(start, stop - 1 + window)


def cover(start: np.ndarray, stop: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in one of the ranges."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, start, 1)
    np.add.at(marks, stop, -1)
    return np.cumsum(marks[:-1]) > 0


def joined_words(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray, rows: np.ndarray, keep: np.ndarray
) -> list[str]:
    """The kept words of each row, joined by single spaces."""
    # every kept word with the byte after it, which becomes a space
    size = (stop - start + 1)[keep]
    ends = np.append(0, np.cumsum(size))
    take = np.repeat(start[keep] - ends[:-1], size) + np.arange(ends[-1])
    text = np.append(data, np.uint8(0x20))[take]
    text[ends[1:] - 1] = 0x20
    text = text.tobytes()
    at = ends[np.append(0, np.cumsum(keep))[rows]]
    return [text[a : max(a, b - 1)].decode() for a, b in zip(at[:-1], at[1:])]
