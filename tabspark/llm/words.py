"""Words of a whole Arrow text column as 64-bit hashes, without a Python loop over words.

A word is a maximal run of bytes other than space and \\t \\n \\v \\f \\r; in UTF-8
that is the same as a run of code points other than those six.  A word's hash
is a polynomial in its bytes taken from running sums over the column's own
buffer, then mixed, so equal words hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18  # work arrays take about 50 times as much, and workers keep what they once took
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INV = np.uint64(pow(int(_BASE), -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value (one to one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _TABLES or len(_TABLES[name]) < n:
        _TABLES[name] = _powers(base, max(n, PIECE_BYTES + 1))
    return _TABLES[name][:n]


def _hash_piece(data: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a piece that cuts no word."""
    edge = np.diff(_SPACE[data].view(np.int8), prepend=np.int8(1), append=np.int8(1))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * _table("up", _BASE, len(data)), out=sums[1:])
    return start, end, mix((sums[end] - sums[start]) * _table("down", _BASE_INV, len(data) + 1)[start])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the n + 1 offsets of its rows; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends.astype(np.int64)


def _cut(data: np.ndarray, at: int, stop: int) -> int:
    """End of a piece from ``at``: about PIECE_BYTES on, after a space, or ``stop``."""
    end = at + PIECE_BYTES
    while end < stop:
        if _SPACE[data[end - 1]]:
            return end
        spaces = np.flatnonzero(_SPACE[data[max(at, end - 4096) : end]])
        if len(spaces):
            return max(at, end - 4096) + int(spaces[-1]) + 1
        end += PIECE_BYTES
    return stop


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, word counts of the rows) for runs of rows.

    Runs hold about PIECE_BYTES of text; a longer text is a run of its own and
    is hashed piece by piece.  ``lower`` reads A-Z as a-z.
    """
    data, ends = text_buffer(texts)
    row, n = 0, len(ends) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + PIECE_BYTES, "right")) - 1)
        lo, hi = int(ends[row]), int(ends[stop])
        if stop == row + 1:
            parts = []
            while lo < hi:
                cut = _cut(data, lo, hi)
                parts.append(_hash_piece(data[lo:cut], lower)[2])
                lo = cut
            hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
            counts = np.array([len(hashes)])
        else:
            # a space after each row keeps the last word of one apart from the first of the next
            size = np.diff(ends[row : stop + 1])
            piece = np.full(hi - lo + len(size), 32, np.uint8)
            at = np.arange(hi - lo) + np.repeat(np.arange(len(size)), size)
            piece[at] = data[lo:hi]
            start, _, hashes = _hash_piece(piece, lower)
            counts = np.diff(np.searchsorted(start, ends[row : stop + 1] - lo + np.arange(len(size) + 1)))
        yield row, hashes, counts
        row = stop


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, by doubling."""
    out, have, total = None, hashes, 0
    step, n = 1, len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    while True:
        if size & step:
            part = have[total : total + n]
            out = part if out is None else mix(out * np.uint64(0xD6E8FEB86659FD93) + part)
            total += step
        if total == size:
            return out if out is not hashes[:n] else out.copy()
        have = mix(have[:-step] * np.uint64(0xA0761D6478BD642F) + have[step:])
        step *= 2
