"""Cutting whole Arrow text columns into the pieces that a byte-pair encoder works on.

Public byte-pair vocabularies first split a text into runs of letters, of
digits and of other signs, so an encoder only has to know each distinct piece.
``TextEncoder`` finds the pieces of many documents at once in NumPy, encodes
each distinct one a single time and puts the ids of the documents together.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tabspark.llm.words import mix, text_buffer

PIECE_CHARS = 1 << 17  # work arrays take about 100 times as much, and workers keep what they once took
LETTER, DIGIT, OTHER, SPACE = 0, 1, 2, 3
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# between a letter or digit and a following plain space and letter no piece goes on
_CUT = re.compile(r"[a-z0-9](?= [a-zA-Z])")
_CASED = 0xA000  # code points from here on go to the library's own normaliser
_WHITE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class _Characters:
    """Class of every code point, and the powers that hash pieces; built once per process."""

    _made: "_Characters | None" = None

    def __init__(self) -> None:
        n = 0x110000
        self.kind = np.full(n, OTHER, np.uint8)
        for start in range(0, n, 1 << 14):
            first = bytes(map(ord, (unicodedata.category(chr(c))[0] for c in range(start, min(n, start + (1 << 14))))))
            found = np.frombuffer(first, np.uint8)
            self.kind[start : start + len(found)] = np.where(found == ord("L"), LETTER, np.where(found == ord("N"), DIGIT, OTHER))
        self.kind[_WHITE] = SPACE
        up = np.full(PIECE_CHARS + 1, _BASE, np.uint64)
        down = np.full(PIECE_CHARS + 1, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    @classmethod
    def get(cls) -> "_Characters":
        if cls._made is None:
            cls._made = cls()
        return cls._made


@lru_cache(maxsize=1)
def _lower_case() -> tuple[np.ndarray, np.ndarray]:
    """Lower case of each code point, and whether the table may be used for it.

    Code points whose lower case is longer, or which composition may change,
    need the library's own normaliser.
    """
    lower = np.arange(_CASED, dtype=np.uint32)
    plain = np.zeros(_CASED + 1, bool)
    for a in range(0x300):
        low = chr(a).lower()
        lower[a] = ord(low[0])
        plain[a] = len(low) == 1
    for a, b in ((0x370, 0x530), (0x2010, 0x2028), (0x20A0, 0x20C0), (0x4E00, 0x9FA6), (0x3041, 0x3097)):
        for c in range(a, b):
            low = chr(c).lower()
            lower[c] = ord(low[0])
            plain[c] = len(low) == 1 and unicodedata.normalize("NFC", chr(c)) == chr(c) and unicodedata.combining(chr(c)) == 0
    return lower, plain


def ragged_take(flat: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the slices ``flat[at : at + size]``; also return where each starts, and the total length."""
    total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    return flat[np.repeat(at - total[:-1], size) + np.arange(total[-1])], total


def cut_pieces(chars: np.ndarray, rows: np.ndarray, lead_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each piece of ``chars``; ``rows`` marks where a document starts.

    ``lead_space`` keeps white space: a last plain space belongs to the piece
    after it, other white space is a piece of its own and digits form runs.
    Without it white space is dropped and every digit is a piece.  Either way
    an apostrophe with s, t, re, ve, m, ll or d after it forms a piece.
    """
    n = len(chars)
    kind = _Characters.get().kind[chars]
    first = np.ones(n + 1, bool)
    first[1:n] = kind[1:] != kind[:-1]
    is_row = np.zeros(n + 3, bool)
    is_row[rows] = True
    first[:n] |= is_row[:n]
    space = kind == SPACE
    if lead_space:
        # the last white space before other signs stands apart; a plain space moves to what follows
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~is_row[1:n])
        first[last] = True
        joined = last[chars[last] == 32]
        first[joined + 1] = False
    else:
        first[:n] |= kind == DIGIT
    # a lone apostrophe at the start of a piece, then letters
    quote = np.flatnonzero((chars[:-1] == 39) & first[: n - 1] & first[1:n] & (kind[1:] == LETTER)) if n > 1 else np.zeros(0, int)
    if len(quote):
        quote = quote[~is_row[quote + 1]]
        one, two = chars[quote + 1], chars[np.minimum(quote + 2, n - 1)]
        inside = (quote + 2 < n) & ~is_row[quote + 2]
        short = np.isin(one, [115, 116, 109, 100])
        long = inside & (((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108))
        first[quote[short | long] + 1] = False
        first[quote[short] + 2] = True
        first[quote[long] + 3] = True
    at = np.flatnonzero(first)
    start, end = at[:-1], at[1:]
    if not lead_space:
        keep = ~space[start]
        start, end = start[keep], end[keep]
    return start, end


class TextEncoder:
    """Token ids of whole text columns, each distinct piece encoded once.

    ``encode_pieces`` maps a list of pieces to their ids; ``encode_text`` does
    the same for a whole text and takes those with ``markers`` (special tokens
    written out in the text) or rare characters.  At most ``remember`` pieces
    are kept between calls; beyond, the half that was used last stays.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Sequence[Sequence[int]]], encode_text: Callable[[str], Sequence[int]],
                 markers: Sequence[str], lead_space: bool, lower: bool = False, remember: int = 600_000) -> None:
        self.encode_pieces, self.encode_text = encode_pieces, encode_text
        self.markers = [m.encode() for m in markers]
        self.lead_space, self.lower, self.remember = lead_space, lower, remember
        # known pieces in order of their hashes: where their ids are, how many, and the call that last used them
        self.hashes, self.at, self.size, self.used = np.zeros(0, np.uint64), *np.zeros((3, 0), np.int32)
        self.ids, self.filled, self.calls = np.zeros(1 << 16, np.int32), 0, 0

    def _forget(self) -> None:
        keep = np.sort(np.argpartition(-self.used, self.remember // 2)[: self.remember // 2])
        self.ids, total = ragged_take(self.ids, self.at[keep], self.size[keep])
        self.hashes, self.size, self.used = self.hashes[keep], self.size[keep], self.used[keep]
        self.at, self.filled = total[:-1].astype(np.int32), len(self.ids)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self.hashes) + len(hashes) > self.remember and len(self.hashes) > self.remember // 2:
            self._forget()
        made = self.encode_pieces(pieces)
        size = np.fromiter(map(len, made), np.int32, len(made))
        stop = self.filled + int(size.sum())
        if stop > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.filled], np.zeros(max(stop, self.filled // 2), np.int32)])
        self.ids[self.filled : stop] = np.fromiter((i for ids in made for i in ids), np.int32, stop - self.filled)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.at = np.insert(self.at, place, self.filled + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.used = np.insert(self.used, place, self.calls)
        self.filled = stop

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where sorted hashes are among the known ones, and whether they are."""
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        return place, known

    def _encode(self, chars: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several documents in a row, and how many each has."""
        c = _Characters.get()
        if self.lower:
            chars = _lower_case()[0][chars]
        start, end = cut_pieces(chars, rows, self.lead_space)
        if len(chars) > PIECE_CHARS:
            raise ValueError("piece too long")
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * c.up[: len(chars)], out=sums[1:])
        distinct, which, back = np.unique(mix((sums[end] - sums[start]) * c.down[start]), return_index=True, return_inverse=True)
        self.calls += 1
        place, known = self._places(distinct)
        self.used[place[known]] = self.calls
        if not known.all():
            text = chars.astype("<u4").tobytes()
            new = which[~known]
            self._learn(distinct[~known], [text[x:y].decode("utf-32-le") for x, y in zip((start[new] * 4).tolist(), (end[new] * 4).tolist())])
            place, known = self._places(distinct)
        place = place[back]
        ids, total = ragged_take(self.ids, self.at[place], self.size[place])
        return ids, np.diff(total[np.searchsorted(start, np.append(rows, len(chars)))])

    def _is_plain(self, raw: bytes, chars: np.ndarray) -> bool:
        """Whether a text can be cut here: without special tokens or, in lower case, rare characters."""
        return not any(m in raw for m in self.markers) and not (self.lower and not _lower_case()[1][np.minimum(chars, _CASED)].all())

    def long_text(self, text: str) -> list[int]:
        """Ids of one text of any length, cut only where no piece can span the cut."""
        out: list[int] = []
        while len(text) > PIECE_CHARS:
            cuts = [m.end() for m in _CUT.finditer(text, PIECE_CHARS // 2, PIECE_CHARS)]
            if not cuts:
                return out + self.encode_pieces_slowly(text)
            out += self._encode(np.frombuffer(text[: cuts[-1]].encode("utf-32-le"), np.uint32), np.zeros(1, np.int64))[0].tolist()
            text = text[cuts[-1] :]
        return out + self._encode(np.frombuffer(text.encode("utf-32-le"), np.uint32), np.zeros(1, np.int64))[0].tolist() if text else out

    def encode_pieces_slowly(self, text: str) -> list[int]:
        """Ids of a text that holds a single piece of more than PIECE_CHARS / 2 characters."""
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if self.lower:
            chars = _lower_case()[0][chars]
            text = chars.astype("<u4").tobytes().decode("utf-32-le")
        start, end = cut_pieces(chars, np.zeros(1, np.int64), self.lead_space)
        return [i for ids in self.encode_pieces([text[a:b] for a, b in zip(start.tolist(), end.tolist())]) for i in ids]

    def column(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, number of ids per row) for runs of rows that cover the column in order."""
        data, ends = text_buffer(texts)
        row, n = 0, len(ends) - 1
        while row < n:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + PIECE_CHARS, "right")) - 1)
            raw = data[ends[row] : ends[stop]].tobytes()
            chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
            hard = len(chars) > PIECE_CHARS or not self._is_plain(raw, chars)
            if hard and stop > row + 1:
                for i in range(row, stop):
                    yield from self._one(data[ends[i] : ends[i + 1]].tobytes())
            elif hard:
                yield from self._one(raw)
            else:
                lead = np.concatenate([[0], np.cumsum((data[ends[row] : ends[stop]] & 0xC0) != 0x80)])
                yield self._encode(chars, lead[ends[row:stop] - ends[row]]) if len(chars) else (np.zeros(0, np.int32), np.zeros(stop - row, np.int64))
            row = stop

    def _one(self, raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        text = raw.decode("utf-8")
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        plain = self._is_plain(raw, chars)
        if not plain or len(chars) > PIECE_CHARS:
            ids = np.asarray(self.long_text(text) if plain else self.encode_text(text), np.int32)
            yield ids, np.array([len(ids)])
        elif len(chars):
            yield self._encode(chars, np.zeros(1, np.int64))
        else:
            yield np.zeros(0, np.int32), np.zeros(1, np.int64)


def binary_array(data: bytes | np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary column whose values are the slices of ``data`` between the n + 1 offsets ``ends``."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def id_column(encoder: TextEncoder, texts: pa.Array, end_id: int | None = None) -> pa.Array:
    """Ids of each text as little-endian 32-bit integers; ``end_id`` follows each text if given."""
    made, sizes = [], []
    for ids, counts in encoder.column(texts):
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
        made.append(ids)
        sizes.append(counts)
    ids = np.concatenate(made) if made else np.zeros(0, np.int32)
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1, np.int64)
    return binary_array(ids.astype("<u4"), ends * 4)
