"""A compressed full-text index (FM-index) over words, searched backwards for many places at once.

The index holds the Burrows-Wheeler transform of a shard's passages in a wavelet
matrix: one bit vector for each bit of a word's number, with running counts
for every 64 bits.  Searching backwards from a word tells how far the words
before it still occur twice; these lengths are the matching statistics from
which repeated windows follow.
"""

from __future__ import annotations

import numpy as np

_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)  # the bits before each of 64


class WaveletMatrix:
    """Counts of any symbol before any place of a sequence, by one look for each bit of the symbol."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        symbols = symbols.astype(np.min_scalar_type(n_symbols))
        for place in reversed(range(max(n_symbols - 1, 1).bit_length())):
            bit = 1 << place
            ones = (symbols & symbols.dtype.type(bit)) != 0
            packed = np.zeros(len(ones) // 64 + 1, "<u8")
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
        every = np.arange(n_symbols)
        self.start = self._follow(every, np.zeros(n_symbols, np.int64))

    def _follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = place >> 6
            ones = before.take(block) + np.bitwise_count(packed.take(block) & _BELOW.take(place & 63))
            place = np.where((symbol & bit) != 0, zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._follow(symbol, place) - self.start[symbol]


def _suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of a sequence, sorted by at least ``depth`` symbols from there on.

    Each turn sorts by as many ranks as fit one key, and only the places that
    still tie with another.
    """
    n = len(symbols)
    rank = np.concatenate([symbols, [0]]).astype(np.int64)
    order, tied = np.arange(n), np.arange(n)  # tied: where in ``order`` places are still to be sorted
    have = 1
    bits = max(int(rank.max()).bit_length(), 1)
    while True:
        places, many = order[tied], min(63 // bits, -(-depth // have))
        key = rank[places]
        for i in range(1, many):
            key = key << bits | rank[np.minimum(places + i * have, n)]
        by_key = np.argsort(key)
        places, key = places[by_key], key[by_key]
        order[tied] = places
        have *= many
        if have >= depth:
            return order
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        first = np.flatnonzero(new)
        rank[places] = np.repeat(tied[first[:-1]], np.diff(first))
        tied = tied[~(new[1:] & new[:-1])]
        if not len(tied):
            return order
        bits = max(n.bit_length(), 1)


class WordIndex:
    """Index over passages (``words`` joined, ``sizes`` words each) for runs of up to ``depth`` words."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, depth: int):
        self.at = np.cumsum(sizes + 1) - sizes - 1  # where passages start; a 0 follows each
        known, numbers = np.unique(words, return_inverse=True)
        self.text = np.zeros(len(words) + len(sizes), np.int32)
        self.text[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)] = numbers + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(known) + 1))])
        self.matrix = WaveletMatrix(self.text[_suffix_order(self.text, depth) - 1], len(known) + 1)

    def _before(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.matrix.count(symbol, place)

    def repeated_before(self, last: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each place ``last``: how many words, it included and ``most`` at most, form a run that occurs twice."""
        length = np.zeros(len(last), np.int64)
        live = np.arange(len(last))
        low, high = self.first[self.text[last]], self.first[self.text[last] + 1]
        while True:
            live, low, high = (x[high - low > 1] for x in (live, low, high))
            length[live] += 1
            live, low, high = (x[length[live] < most[live]] for x in (live, low, high))
            if not len(live):
                return length
            symbol = self.text[last[live] - length[live]]
            low, high = np.split(self._before(np.tile(symbol, 2), np.concatenate([low, high])), 2)


def repeated_windows(words: np.ndarray, sizes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, first window, number of windows) of the windows of ``size`` words that occur twice or more.

    Passages have ``size`` to ``2 * size`` words.  A run of words that occurs
    once rules out every window around it, so most passages need only a few
    steps.  The first search starts from the first window, the next from the
    last, and then each from the middle of what is still open.
    """
    index = WordIndex(words, sizes, 2 * size)
    low, high = index.at, index.at + sizes - size  # open windows, by where they start
    found, turn = [], 0
    while len(low):
        probe = low if turn == 0 else high if turn == 1 else (low + high) // 2
        length = index.repeated_before(probe + size - 1, probe - low + size)
        hit = length >= size
        start = np.where(hit, probe + size - length, probe)
        end = np.where(hit, probe, np.minimum(probe + size - 1 - length, high))
        found.append((start[hit], end[hit] - start[hit] + 1))
        low, high = np.concatenate([low, end + 1]), np.concatenate([start - 1, high])
        low, high = low[low <= high], high[low <= high]
        turn += 1
    start, count = (np.concatenate(x) for x in zip(*found))
    passage = np.searchsorted(index.at, start, "right") - 1
    return passage, start - index.at[passage], count
