"""Spelling variants against comparing all pairs of words; all words are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from tabspark.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (n, len(near), *((best, counts[best]) if near and counts[best] >= 5 * n else (None, None)))

    def root(word):
        return word if out[word][2] is None else root(out[word][2])

    return {w: (*r, root(w)) for w, r in out.items()}


def _result(df):
    rows = df.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}


def _words():
    rng = np.random.default_rng(3)
    counts = {"".join(rng.choice(list("aenié"), rng.integers(3, 8))): int(5 ** rng.uniform(1, 5)) for _ in range(1500)}
    chain = {"banane": 5, "bananen": 25, "bananan": 25, "bananenz": 125, "bananeñz": 625, "x" * 3000: 5, "x" * 2999 + "y": 25, "x" * 3001: 25}
    return counts | chain


@pytest.mark.parametrize("shard_words, block", [(100_000, 1 << 14), (5, 1)])
def test_forms_equal_all_pairs(spark, monkeypatch, shard_words, block):
    # small limits cut shards at lower levels, and take the search down to each leaf
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    counts = _words()
    shard = spelling._Shard
    if block == 1:
        import pyarrow as pa

        monkeypatch.setattr(spelling, "BLOCK_PAIRS", block)
        same = [w for w in counts if len(w) in (5, 6)]
        found = shard(pa.array(same), np.array([counts[w] for w in same]), np.array([6]))
        pairs = {w: [v for v in same if _near(w, v) and 6 in (len(w), len(v))] for w in same}
        assert found.near.tolist() == [len(pairs[w]) for w in same]
        counts = dict(list(counts.items())[:200])
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert _result(spelling.common_forms(df)) == _expected(counts)


def test_words_of_texts(spark):
    texts = [None, "", "÷ 12", "Banana BANANA banana. ÉCLAIR éclair banana-banana", "bananas " * 30, "Éclair's " * 5, "word" * 20_000 + " short" * 9]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = [(t, "x", 1, "y") for t in texts]
    schema = "text string, word string, n int, shard string"  # names used inside
    assert _result(spelling.spelling_variants(spark.createDataFrame(rows, schema))) == _expected(counts)
    assert spelling.spelling_variants(spark.createDataFrame([], schema)).count() == 0
