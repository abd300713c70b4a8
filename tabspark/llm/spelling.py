"""Spelling variants: words that differ by one letter, led to their common form.

Letters are dealt to a few groups, and a word is described by how many letters
it has of each.  One inserted, deleted or replaced letter changes these counts
by a surplus of at most one and a deficit of at most one.  So words are arranged
in a trie by successive counts, and a depth-first search takes all words looking
for neighbours down it at once, each with a budget of one surplus and one
deficit.  The words at the leaves are then compared letter by letter.

The upper levels of the trie are its shards: a word is sent to each shard where
its budget can lead.  Large vocabularies are cut at a lower level, so that no
shard outgrows a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.tables import stored
from tabspark.llm.workers import frees_memory
from tabspark.session import ship_package

GROUPS = 12  # a letter's group is its code modulo this, so common letters fall in different ones
LEVELS = [5, 1, 2, 9, 6, 8, 7, 3, 0, 4, 10, 11]  # groups with e, a, n, i, r, t, s, o first: they tell words apart best
SHARD_LEVELS = 3
SHARD_WORDS = 100_000  # beyond so many words in a shard, shards are cut a level lower
BLOCK_PAIRS = 1 << 14  # so few pairs of words are compared at once rather than taken further down
COMPARED_LETTERS = 1 << 21
HELD_WORDS = 200_000


def word_counts(df: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): runs of letters A-Z, a-z and À-ÿ in whole texts, A-Z as a-z, that are long and frequent enough."""
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % min_chars)

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    # lower() of bytes changes A-Z only
                    held.update(letters.findall(value.as_buffer().to_pybytes().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield as_batch()
                    held.clear()
        yield as_batch()

    return df.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in a row, one byte each; their lengths; and the counts of each group by level."""
    listed = words.to_pylist()
    codes = np.frombuffer("".join(listed).encode("latin-1"), np.uint8)
    size = np.fromiter(map(len, listed), np.int64, len(listed))
    place = np.argsort(LEVELS)[codes % GROUPS]
    counts = np.bincount(np.repeat(np.arange(len(size)), size) * GROUPS + place, minlength=len(size) * GROUPS)
    return codes, size, counts.reshape(-1, GROUPS).astype(np.int32)


def _changes(levels: int) -> list[tuple[int, list[int]]]:
    """Steps (length, counts of the upper levels) to the shards where a word looks for others.

    A pair is looked for once: from the shorter word, or from the lesser counts.
    """
    unit = np.eye(levels, dtype=int)
    replaced = [unit[i] - below for i in range(levels) for below in [0 * unit[i], *unit[i + 1 :]]]
    return [(0, [0] * levels), (1, [0] * levels), *[(1, u.tolist()) for u in unit], *[(0, r.tolist()) for r in replaced]]


def _shards(words: DataFrame, levels: int, everywhere: bool) -> DataFrame:
    """(shard, word, n): each word in its own shard, or also in those where its neighbours may be."""
    changes = _changes(levels) if everywhere else _changes(levels)[:1]

    @frees_memory
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, size, counts = _letters(batch.column("word"))
            own = np.column_stack([size, counts[:, :levels]])
            for longer, step in changes:
                shard = own + [longer, *step]
                rows = np.flatnonzero((shard >= 0).all(axis=1) & (shard[:, 1:].sum(axis=1) <= shard[:, 0]))
                key = np.ascontiguousarray(shard[rows], "<i4").view(f"V{4 * (levels + 1)}")[:, 0]
                sent = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(key.tolist(), pa.binary()), *sent.columns], ["shard", "word", "n"])

    return words.select("word", "n").mapInArrow(send, "shard binary, word string, n long")


class _Shard:
    """The words of one shard of the trie and those that look for neighbours in it.

    Gives for each word how many neighbours it has here, and the best of them:
    the most frequent, of equal ones the first in code-point order.
    """

    def __init__(self, words: pa.Array, n: np.ndarray, shard: np.ndarray) -> None:
        self.codes, self.size, self.counts = _letters(words)
        self.at = np.cumsum(self.size) - self.size
        levels = len(shard) - 1
        home = (self.size == shard[0]) & (self.counts[:, :levels] == shard[1:]).all(axis=1)
        inside = np.flatnonzero(home)
        # sorted by counts, each node of the trie is a range
        self.leaves = inside[np.lexsort(self.counts[inside].T[::-1])]
        self.order = np.full(len(home), -1)
        self.order[self.leaves] = np.arange(len(self.leaves))
        rank = np.lexsort((np.argsort(np.argsort(np.array(words.to_pylist(), object))), -n))
        self.by_rank, self.rank = rank, np.argsort(rank)
        self.near, self.best = np.zeros(len(home), np.int64), np.full(len(home), len(home))
        shorter = self.size < shard[0]
        for seekers, deficit in ((np.flatnonzero(~shorter), 1), (np.flatnonzero(shorter), 0)):
            step = shard[1:] - self.counts[seekers, :levels]
            left = np.stack([1 - np.maximum(step, 0).sum(axis=1), deficit - np.maximum(-step, 0).sum(axis=1)])
            self._search(levels, 0, len(self.leaves), seekers, left)

    def _search(self, level: int, lo: int, hi: int, seekers: np.ndarray, left: np.ndarray) -> None:
        """Go down from the node that holds ``leaves[lo:hi]``; ``left`` is what remains of each seeker's surplus and deficit."""
        if lo == hi or not len(seekers):
            return
        if level == GROUPS or (hi - lo) * len(seekers) <= BLOCK_PAIRS:
            rows = max(1, BLOCK_PAIRS // (hi - lo))
            for i in range(0, len(seekers), rows):
                self._leaf(level, lo, hi, seekers[i : i + rows], left[:, i : i + rows])
            return
        column = self.counts[self.leaves[lo:hi], level]
        edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), hi - lo]
        wanted = self.counts[seekers, level]
        for a, b in zip(edges, edges[1:]):
            step = column[a] - wanted
            close = np.flatnonzero((step <= left[0]) & (-step <= left[1]))
            spent = np.stack([np.maximum(step[close], 0), np.maximum(-step[close], 0)])
            self._search(level + 1, lo + a, lo + b, seekers[close], left[:, close] - spent)

    def _leaf(self, level: int, lo: int, hi: int, seekers: np.ndarray, left: np.ndarray) -> None:
        step = self.counts[self.leaves[lo:hi], level:][None] - self.counts[seekers, level:][:, None]
        surplus, deficit = np.maximum(step, 0).sum(axis=2), np.maximum(-step, 0).sum(axis=2)
        one, other = np.nonzero((surplus <= left[0][:, None]) & (deficit <= left[1][:, None]))
        one, other = seekers[one], self.leaves[lo + other]
        # words at home in this shard meet twice
        once = self.order[one] < self.order[other]
        one, other = one[once], other[once]
        if not len(one):
            return
        rows = max(1, COMPARED_LETTERS // int(self.size[other[0]]))
        apart = np.concatenate([self._one_letter_apart(one[i : i + rows], other[i : i + rows]) for i in range(0, len(one), rows)])
        one, other = one[apart], other[apart]
        for word, neighbour in ((one, other), (other, one)):
            self.near += np.bincount(word, minlength=len(self.near))
            np.minimum.at(self.best, word, self.rank[neighbour])

    def _one_letter_apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether each word of ``other`` is that of ``one`` with one letter replaced or, if longer, inserted."""
        size = int(self.size[one[0]])
        inserted = int(self.size[other[0]]) - size
        a, b = (self.codes[self.at[x][:, None] + np.arange(n)] for x, n in ((one, size), (other, size + inserted)))
        if not inserted:
            return (a != b).sum(axis=1) == 1
        first = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
        last = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        return first + last >= size


def _neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): how many words are one letter from each word that has any, and the most frequent."""
    levels = SHARD_LEVELS
    while levels < GROUPS and not _shards(words, levels, False).groupBy("shard").count().where(F.col("count") > SHARD_WORDS).isEmpty():
        levels += 1

    def search(group: pa.Table) -> pa.Table:
        word, n = group["word"].combine_chunks(), group["n"].to_numpy()
        found = _Shard(word, n, np.frombuffer(group["shard"][0].as_buffer(), "<i4"))
        some = np.flatnonzero(found.near)
        best = found.by_rank[found.best[some]]
        return pa.table([word.take(pa.array(some)), pa.array(found.near[some]), word.take(pa.array(best)), pa.array(n[best])], ["word", "n_near", "form", "form_n"])

    parts = _shards(words, levels, True).groupBy("shard").applyInArrow(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of each (word, form), following forms to the last; each round doubles how far a word has got."""
    links = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def common_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Lead each word to its common form.

    ``words`` has distinct words of letters a-z and À-ÿ and their counts ``n``.
    Two words are near if one letter inserted, deleted or replaced makes one of
    the other.  The form of a word is its most frequent near word (ties: the
    first in code-point order) if that is at least ``ratio`` times as frequent,
    else null.  Adds ``n_near``, ``form``, ``form_n`` and ``root``, the last word
    reached by following forms, which is the word itself if it has none.
    """
    ship_package(words.sparkSession)
    words = stored(words.select("word", "n"), "words")
    common = F.col("form_n") >= ratio * F.col("n")
    near = words.join(_neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    near = stored(near, "near-words")
    return near.join(_roots(near.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(df: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """The words of a column of texts with their common forms; null texts have no words, and other columns don't matter."""
    return common_forms(word_counts(df, text, min_chars, min_count))
