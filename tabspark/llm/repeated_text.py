"""Removing passages that occur more than once anywhere in a table of texts.

A repeated passage is a window of consecutive words that occurs twice.  All
copies of a window have to meet in one shard: the least hash among its short
word runs is the same in every copy, so it names the shard.  Neighbouring
windows mostly share that run and travel together as one passage.  Each shard
builds a compressed full-text index over its passages and searches it for them.
The index knows words by 8 bits of their hashes; what it finds counts only if
the hash of the whole window, which travels along, occurs twice as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.pretokens import binary_array, ragged_take
from tabspark.llm.word_index import repeated_windows
from tabspark.llm.words import mix, windows, word_hashes
from tabspark.llm.workers import frees_memory
from tabspark.session import ship_package

ANCHOR_WORDS = 3  # fewer make longer passages with less overlap; more spread common ones better
INDEX_WORDS = 1 << 19  # an index is closed at the first new anchor after so many words


def _least_in_each(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, by doubling."""
    n, step = len(values) - width + 1, 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step : width - step + n])


def _passages(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of up to ``size`` windows with one anchor: text, first window, number of windows, anchor, digest, words, hashes of the windows."""
    anchor_words = min(ANCHOR_WORDS, size)
    for row, hashes, counts in word_hashes(texts):
        if len(hashes) < size:
            continue
        anchors = _least_in_each(windows(hashes, anchor_words), size - anchor_words + 1)
        ends = np.cumsum(counts)
        text = np.repeat(np.arange(len(counts)), counts)[: len(anchors)]
        inside = np.flatnonzero(np.arange(len(anchors)) + size <= ends[text])
        if not len(inside):
            continue
        text, anchor = text[inside], anchors[inside]
        new = np.concatenate([[True], (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])])
        place = np.arange(len(inside))
        first = np.flatnonzero(new | ((place - np.maximum.accumulate(np.where(new, place, 0))) % size == 0))
        length = np.diff(first, append=len(inside))
        window = windows(hashes, size)
        digest = mix(window[inside[first]] + mix(window[inside[first] + length - 1] + length.astype(np.uint64)))
        words = ragged_take((hashes >> np.uint64(56)).astype("<u1"), inside[first], length + size - 1)[0]
        yield row + text[first], inside[first] - (ends - counts)[text[first]], length, anchor[first], digest, words, window[inside]


def _confirmed(window: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of runs of windows whose hashes occur twice: which run, how far into it, how many windows."""
    hashes, total = ragged_take(window, first, count)
    _, back, times = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = times[back] > 1
    run = np.repeat(np.arange(len(count)), count)
    fresh = np.concatenate([[True], run[1:] != run[:-1]]) if len(run) else np.zeros(0, bool)
    starts = np.flatnonzero(twice & (fresh | ~np.concatenate([[False], twice[:-1]])))
    stops = np.flatnonzero(twice & np.concatenate([fresh[1:] | ~twice[1:], [True]])) + 1
    return run[starts], starts - total[run[starts]], stops - starts


def _repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """(key, start, length): runs of windows of a text whose word sequence also starts elsewhere."""
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = {"keys": "<i8", "starts": "<i4", "lengths": "<u2", "anchors": "<u4", "words": "<u1", "windows": "<u4", "windows_high": "<u2", "known_keys": "<i8", "known_starts": "<i4", "known_lengths": "<u2"}

    @frees_memory
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_passages(batch.column(1), size))
            if not parts:
                continue
            row, start, length, anchor, digest, words, window = (np.concatenate(x) for x in zip(*parts))
            key = batch.column(0).to_numpy()[row]
            # equal passages in one batch are known to be repeated, and one of them stands for all
            _, first, which, copies = np.unique(digest, return_index=True, return_inverse=True, return_counts=True)
            shard = mix(anchor) % np.uint64(shards)
            sent, told = first[np.argsort(shard[first], kind="stable")], np.flatnonzero(copies[which] > 1)
            told = told[np.argsort(shard[told], kind="stable")]
            edge, told_edge = (np.searchsorted(shard[x], np.arange(shards + 1, dtype=np.uint64)) for x in (sent, told))
            sizes = length + size - 1
            moved, total = ragged_take(words, (np.cumsum(sizes) - sizes)[sent], sizes[sent])
            hashes, windows_before = ragged_take(window, (np.cumsum(length) - length)[sent], length[sent])
            columns = [(key[sent], edge), (start[sent], edge), (length[sent], edge), (anchor[sent] >> np.uint64(32), edge), (moved, total[edge]),
                       (hashes & np.uint64(0xFFFFFFFF), windows_before[edge]), (hashes >> np.uint64(48), windows_before[edge]),
                       (key[told], told_edge), (start[told], told_edge), (length[told], told_edge)]
            packed = [binary_array(x.astype(kind), at * np.dtype(kind).itemsize) for (x, at), kind in zip(columns, kinds.values())]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shards, dtype=np.int32)), *packed], ["shard", *kinds])

    @frees_memory
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {c: [] for c in kinds}
        for batch in batches:
            for c, kind in kinds.items():
                held[c] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(c)]
        if not held["keys"]:
            return
        got = {c: np.concatenate(held.pop(c)) for c in kinds}
        spans = lambda *columns: pa.RecordBatch.from_arrays([pa.array(x.astype(t)) for x, t in zip(columns, ("i8", "i4", "i4"))], ["key", "start", "length"])
        yield spans(got["known_keys"], got["known_starts"], got["known_lengths"])
        sizes = got["lengths"].astype(np.int64) + size - 1
        at, window_at = np.cumsum(sizes) - sizes, np.cumsum(got["lengths"], dtype=np.int64) - got["lengths"]
        window = got.pop("windows").astype(np.uint64) | got.pop("windows_high").astype(np.uint64) << np.uint64(32)
        order = np.argsort(got["anchors"], kind="stable")
        anchor, total = got["anchors"][order], np.cumsum(sizes[order])
        lo = 0
        while lo < len(order):
            full = min(int(np.searchsorted(total, total[lo] + INDEX_WORDS)), len(order) - 1)
            hi = int(np.searchsorted(anchor, anchor[full], "right"))
            part = order[lo:hi]
            passage, first, count = repeated_windows(ragged_take(got["words"], at[part], sizes[part])[0], sizes[part], size)
            run, skipped, count = _confirmed(window, window_at[part[passage]] + first, count)
            passage, first = passage[run], first[run] + skipped
            yield spans(got["keys"][part[passage]], got["starts"][part[passage]] + first, count)
            lo = hi

    schema = "shard int, " + ", ".join(f"{c} binary" for c in kinds)
    return texts.mapInArrow(emit, schema).repartitionById(shards, F.col("shard")).mapInArrow(search, "key long, start int, length int")


def _cut_out(size: int):
    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans):
            words = (text or b"").split()  # of bytes: at the same six characters
            n_words.append(len(words))
            if found.is_valid:
                start, length = (found.values.field(i).to_numpy() for i in (0, 1))
                edge = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length + size - 1, minlength=len(words) + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    return cut


def without_repeated_passages(df: DataFrame, text: str = "text", size: int = 35, result: str = "cut") -> DataFrame:
    """Add ``cut`` (n_words, n_removed, kept): ``text`` without the words of repeated windows of ``size`` words.

    Every occurrence of a repeated window goes, the first one too, in the same
    text or another.  ``kept`` joins the words left by one space.  Null and
    empty texts have no words; all columns and rows stay, repeated rows too
    (their texts repeat each other).
    """
    ship_package(df.sparkSession)
    key = F.xxhash64(F.col(text))
    spans = _repeated_spans(df.where(F.length(text) >= 2 * size - 1).select(key.alias("key"), F.col(text).alias("text")), size)
    # a set, as copies of a text all report the same spans
    by_text = spans.groupBy(F.col("key").alias("__key")).agg(F.collect_set(F.struct("start", "length")).alias("__spans"))
    joined = df.withColumn("__key", key).join(by_text, "__key", "left")
    return joined.withColumn(result, _cut_out(size)(F.col(text), F.col("__spans"))).drop("__key", "__spans")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated 35-word passages from all documents and give counts and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"))
