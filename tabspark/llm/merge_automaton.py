"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton starts with one state and an arc to itself for every byte, so it
reads every spelling of a text.  Merges are then built in one by one.  The
gadget for a merge of u and v into w

* turns all arcs of u to a copy of their target that has no arc of v, and
* adds an arc of w beside each path u, v, ending where v ended.

After the last merge each text has exactly one path, and the labels on it are
its byte-pair encoding.  All arcs of one token share their target, so states
are named after tokens, and a copied state is stored as what it took away.
Arcs are looked up in a table that fills with the pairs of tokens met.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.pretokens import TextEncoder, id_column
from tabspark.llm.vocabulary import BYTE_CHARS, read_vocabulary, split_style, vocabulary_path
from tabspark.session import ship_package

START = -1


class MergeAutomaton:
    """Encodes single pieces of text; ``labels`` holds the bytes of each token for decoding."""

    def __init__(self, vocabulary: str) -> None:
        config = json.loads(vocabulary)
        to_byte = {chr(c): b for b, c in BYTE_CHARS.items()}
        spell = lambda token: bytes(to_byte[c] for c in token)
        tokens = {spell(t): i for t, i in config["model"]["vocab"].items() if all(c in to_byte for c in t)}
        special = {t["id"]: t["content"] for t in config["added_tokens"]}
        self.special = {text: i for i, text in special.items()}
        self.labels = [b""] * (1 + max([*tokens.values(), *special]))
        for label, i in tokens.items():
            self.labels[i] = label
        for i, text in special.items():
            self.labels[i] = text.encode()
            tokens = {k: v for k, v in tokens.items() if v != i}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(config["model"]["merges"]):
            u, v = map(spell, merge.split(" ") if isinstance(merge, str) else merge)
            self._add_gadget(rank, tokens[u], tokens[v], tokens[u + v])
        self.trie: dict = {}
        for label, i in tokens.items():
            node = self.trie
            for b in label:
                node = node.setdefault(b, {})
            node[-1] = i
        self.arcs: dict[int, dict[int, bool]] = {START: dict.fromkeys(tokens.values(), True)}

    def _add_gadget(self, rank: int, u: int, v: int, w: int) -> None:
        self.removed[u, v] = rank
        self.parts[w] = (u, v, rank)

    def _has_arc(self, last: int, token: int) -> bool:
        """Whether ``token`` may follow ``last``.

        The state after ``last`` was copied from that of its right part, with
        what had been removed there by then.  An arc of ``token`` was added
        where its left part had one, so it is missing if that was removed before.
        """
        end, until = last, len(self.removed)
        while True:
            start, since = token, len(self.removed)
            while True:
                rank = self.removed.get((end, start))
                if rank is not None and rank < until and rank <= since:
                    return False
                if start not in self.parts:
                    break
                start, _, since = self.parts[start]
            if end not in self.parts:
                return True
            _, end, until = self.parts[end]

    def encode(self, piece: bytes) -> list[int]:
        """Tokens on the one path that spells ``piece``."""
        n = len(piece)
        last = [START] * (n + 1)
        seen = bytearray(n + 1)
        for i in range(n):
            row = self.arcs.get(last[i])
            if row is None:
                row = self.arcs[last[i]] = {}
            node = self.trie
            for j in range(i, n):
                node = node.get(piece[j])
                if node is None:
                    break
                token = node.get(-1)
                if token is None or seen[j + 1]:
                    continue
                arc = row.get(token)
                if arc is None:
                    arc = row[token] = self._has_arc(last[i], token)
                if arc:
                    last[j + 1], seen[j + 1] = token, 1
        out = []
        while n:
            out.append(last[n])
            n -= len(self.labels[last[n]])
        return out[::-1]

    def encode_text(self, text: str, encoder: TextEncoder) -> list[int]:
        """A text with special tokens written out: they stand for themselves, the rest is encoded between them."""
        out: list[int] = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", text):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += encoder.long_text(part)
        return out


@lru_cache(maxsize=2)
def _automaton(vocabulary: str) -> tuple[MergeAutomaton, TextEncoder]:
    automaton = MergeAutomaton(vocabulary)
    keep_space, lower = split_style(json.loads(vocabulary))
    if lower:
        raise ValueError("only vocabularies that keep a text as it is can be decoded to it")
    encoder = TextEncoder(lambda pieces: [automaton.encode(p.encode()) for p in pieces],
                          lambda text: automaton.encode_text(text, encoder), list(automaton.special), keep_space)
    return automaton, encoder


def encode_texts(df: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the tokens of ``text`` as little-endian unsigned 32-bit integers.

    Null and empty texts give an empty value.  A column already named ``ids``
    is replaced.  Any length of text is encoded whole.
    """
    spark = df.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return id_column(_automaton(vocabulary.value)[1], texts)

    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, vocabulary_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the labels of the tokens in ``ids``, special ones included; null ids give an empty text."""
    spark = df.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        label = _automaton(vocabulary.value)[0].labels.__getitem__
        made = [b"".join(map(label, np.frombuffer(x.as_buffer(), "<u4").tolist())) if x.is_valid else b"" for x in column]
        try:
            return pa.array(made, pa.binary()).cast(pa.string())
        except pa.ArrowInvalid:  # ids that don't spell whole characters
            return pa.array([x.decode("utf-8", "replace") for x in made], pa.string())

    return df.withColumn(text, decode(F.col(ids)))


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode it again, and give digests of both."""
    path = vocabulary_path("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, path), path)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
