"""Packing documents into training sequences, in order, with little padding.

A sequence is a window of consecutive tokens of consecutive documents.  Where
windows end is chosen by dynamic programming over the ends of documents and
sentences.  With ``p[j]`` tokens before cut ``j``, the least cost up to it is

    cost[j] = length - p[j] + penalty[j] + min(cost[i] + p[i])

over the cuts ``i`` at most ``length`` tokens back.  A queue that is kept in
rising order has that minimum in front, so each cut costs constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.pretokens import binary_array, id_column
from tabspark.llm.vocabulary import library_encoder, read_vocabulary, vocabulary_path
from tabspark.llm.workers import frees_memory
from tabspark.session import ship_package

# What a cut costs, in tokens of padding: at the end of a document, of a sentence, of any other token.
DOCUMENT_CUT, SENTENCE_CUT, OTHER_CUT = 0, 2, 12
_FORCED_EVERY = 16


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indices of the chosen cuts.  ``ends`` rises by at most ``length`` from one to the next; the last is always chosen."""
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + tokens before, tokens before)
    back, tokens_at, index = {0: 0}, {0: -1}, 0
    for p, penalty in zip(ends.tolist(), penalties.tolist()):
        while queue[0][1] < p - length:
            queue.popleft()
        least, start = queue[0]
        back[p], tokens_at[p] = start, index
        value = least + length + penalty
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, p))
        index += 1
    out, p = [], int(ends[-1])
    while p > 0:
        out.append(tokens_at[p])
        p = back[p]
    return out[::-1]


def _cut_points(ids: np.ndarray, document_ends: np.ndarray, sentence_end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end and what each costs; other tokens count only where sentences are long."""
    ends = np.union1d(np.flatnonzero(sentence_end[ids]) + 1, document_ends)
    gaps = np.diff(ends, prepend=0)
    wide = np.flatnonzero(gaps > length // 8)
    if len(wide):
        inside = [np.arange(ends[i] - gaps[i] + _FORCED_EVERY, ends[i], _FORCED_EVERY) for i in wide]
        forced = np.concatenate(inside)
        ends = np.union1d(ends, forced)
    else:
        forced = np.zeros(0, np.int64)
    penalty = np.full(len(ends), SENTENCE_CUT)
    penalty[np.searchsorted(ends, forced)] = OTHER_CUT
    penalty[np.searchsorted(ends, document_ends)] = DOCUMENT_CUT
    return ends, penalty


@lru_cache(maxsize=2)
def _sentence_ends(vocabulary: str) -> np.ndarray:
    from tokenizers import Tokenizer

    vocab = Tokenizer.from_str(vocabulary).get_vocab()
    out = np.zeros(max(vocab.values()) + 1, bool)
    out[[i for token, i in vocab.items() if token[-1] in ".!?Ċ"]] = True  # the last is how a line feed is written there
    return out


def pack_documents(df: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text", length: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise ``text``, put ``end_id`` after each document and pack all of it into sequences of at most ``length``.

    Gives a row for each piece of a document that lies in one sequence: the
    key, ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Null and empty texts are a lone
    ``end_id``.  Repeated keys are packed as separate documents, and other
    columns are left out.  Windows close at the end of each Arrow batch, so
    memory doesn't grow with the table.
    """
    spark = df.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    @frees_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sentence_end = library_encoder(vocabulary.value), _sentence_ends(vocabulary.value)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            column = id_column(encoder, batch.column(1), end_id)
            document_ends = np.frombuffer(column.buffers()[1], np.int32)[: len(column) + 1].astype(np.int64) // 4
            ids = np.frombuffer(column.buffers()[2], np.int32)
            ends, penalties = _cut_points(ids, document_ends[1:], sentence_end, length)
            cuts = ends[choose_cuts(ends, penalties, length)]
            stops = np.union1d(cuts, document_ends[1:])
            starts = np.concatenate([[0], stops[:-1]])
            row = np.searchsorted(document_ends, starts, "right") - 1
            window = np.searchsorted(cuts, starts, "right")
            window_start = np.concatenate([[0], cuts])[window]
            columns = [
                batch.column(0).take(pa.array(row)), starts - document_ends[row], stops - starts,
                binary_array(ids, np.append(starts, stops[-1]) * 4), np.diff(document_ends)[row], sequence + window, starts - window_start,
            ]
            sequence += len(cuts)
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns],
                                             [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return df.select(key, text).mapInArrow(pack, schema)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and give each piece's place and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
