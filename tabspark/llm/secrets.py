"""Finding secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments of passwords and tokens, cloud access keys and
long hexadecimal runs.  The field tags each word of a line as the beginning,
the inside or the outside of a secret.  It looks at the word's shape, at the
words beside it and at how many such words the whole text has; Viterbi's
algorithm gives the best tags.  Only words with a digit and at least
``MIN_SECRET`` characters, or a part of that size behind a sign, may be tagged
as secret.  All others are outside for certain, so each run of such words is
decoded by itself.

The weights are learned from a bounded sample of texts whose patterns' finds
are the labels.  These alone would only teach what the patterns know, so each
sampled text also gives practice lines: its own words around random keys of
many alphabets, and around ordinary words with digits, such as names, dates
and addresses.  As features leave out the words themselves, the field tags
keys that no pattern knows, and leaves readable words alone.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import ship_package

# kind, pattern, group whose length counts, least length
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS]
LEARNED = "learned"
MIN_SECRET = 12
# Texts that the field learns from; a bound on what reaches one task.
SAMPLE_TEXTS = 4000
PRACTICE_LINES = 2  # made from each sampled text
NEAR_CHARS = 100  # in which the words beside a run are looked for
_CUES = ("passw", "secret", "token", "api")
_LONG_HEX = re.compile(r"[0-9a-f]{24}")
_SPACES = " \t\n\v\f\r"
_SPACE = re.compile(r"[\x20\x09-\x0D]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ELIGIBLE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_SECRET)
# a run of such characters that has a letter and a digit
_SHAPED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d}" % MIN_SECRET
_KEYWORD = re.compile(r"pass|secret|token|key|auth|bearer|credential", re.IGNORECASE)
_LOWER = re.compile(r"[a-z]+")
_CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]+", re.IGNORECASE)
_CLASS_RUN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
N_FEATURES = 42

# What practice lines are made of: alphabets of keys, what stands before them, and ordinary words with digits.
_ALPHABETS = ["0123456789abcdef", "0123456789ABCDEF", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
              string.ascii_letters + string.digits, string.ascii_letters + string.digits + "-_"]
_LEADS = ["", "", "key: ", "key=", "Bearer ", "auth: ", "login ", "credential = \"", "pass "]
_ORDINARY = ["{a}{b}{n}", "{a}-{b}-{n}", "{a}_{n}_{b}", "{n}-{a}-{b}", "https://{a}.example/{b}/{n}", "{A}{B}{n}", "{a}{n}@{b}.example", "2021-03-{d}T{d}:{d}:{d}Z-{a}", "/{a}/{b}-{n}.txt", "{a}={n}&{b}={d}"]


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' finds, leftmost and apart within each kind."""
    out = []
    lower = text.lower()
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(c in lower for c in _CUES) or kind == "access" and "AKIA" not in text or kind == "hex" and not _LONG_HEX.search(text):
            continue
        out += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def _may_be_secret(part: str) -> bool:
    return bool(re.search("[0-9]", part) and re.search("[A-Za-z]", part))


def _shape(word: str) -> list[int]:
    """Features of a word by its characters only."""
    letters = sum(c.isalpha() for c in word)
    digits = sum(c.isdigit() for c in word)
    upper = sum(c.isupper() for c in word)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:]))
    return [
        0, 1 + min(len(word) // 8, 4), 6 + min(4 * digits // len(word), 3), 10 + min(4 * upper // max(letters, 1), 3),
        14 + min(changes // 2, 3), 18 + ("://" in word or "@" in word or "/" in word[:1]), 20 + bool(_KEYWORD.search(word)), 22 + (word[-1] in ":="),
        30 + min(_longest(_LOWER, word) // 2, 3), 34 + min(_longest(_CONSONANTS, word) // 2, 3), 38 + min(8 * len(_CLASS_RUN.findall(word)) // len(word), 3),
    ]


def _longest(pattern: re.Pattern[str], word: str) -> int:
    return max(map(len, pattern.findall(word)), default=0)


def open_runs(text: str) -> list[tuple[np.ndarray, list[tuple[int, int]]]]:
    """Runs of neighbouring words of a line that may be secret: their features, and where the words start and end."""
    runs: list[list[tuple[int, int]]] = []
    end = n_words = 0
    for m in _ELIGIBLE.finditer(text):
        if m.start() < end or not _may_be_secret(m[0]):
            continue
        start = m.start()
        while start > end and text[start - 1] not in _SPACES:
            start -= 1
        gap = text[end:start]
        stop = _SPACE.search(text, m.end())
        if not runs or gap.strip(_SPACES) or "\n" in gap:
            runs.append([])
        end = stop.start() if stop else len(text)
        runs[-1].append((start, end))
        n_words += 1
    return [(_run_features(text, run, n_words), run) for run in runs]


def _run_features(text: str, run: list[tuple[int, int]], in_text: int) -> np.ndarray:
    before = _WORD.findall(text[max(run[0][0] - NEAR_CHARS, 0) : run[0][0]].rpartition("\n")[2])
    after = _WORD.findall(text[run[-1][1] : run[-1][1] + NEAR_CHARS].partition("\n")[0])
    words = [(before or [""])[-1], *(text[a:b] for a, b in run), (after or [""])[0]]
    x = np.zeros((len(run), N_FEATURES))
    for i, (left, word, right) in enumerate(zip(words, words[1:], words[2:])):
        x[i, _shape(word)] = 1
        x[i, 24] = bool(_KEYWORD.search(left))
        x[i, 25] = left[-1:] in (":", "=")
        x[i, 26] = bool(_KEYWORD.search(right))
        x[i, 26 + min(in_text, 3)] = 1
    return x


def _steps(weights: np.ndarray) -> np.ndarray:
    steps = weights[N_FEATURES:].copy()
    steps[OUTSIDE, INSIDE] = -1e9
    return steps


def viterbi(scores: np.ndarray, steps: np.ndarray) -> list[int]:
    """The best sequence of tags for a run of words; the words beside the run are outside."""
    best, back = scores[0] + steps[OUTSIDE], []
    for row in scores[1:]:
        reach = best[:, None] + steps
        back.append(reach.argmax(0))
        best = reach.max(0) + row
    tags = [int((best + steps[:, OUTSIDE]).argmax())]
    for choice in reversed(back):
        tags.append(int(choice[tags[-1]]))
    return tags[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _slope(x: np.ndarray, tags: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope of the log-likelihood of the tags of runs of one length, by the forward-backward algorithm."""
    scores, steps, n = x @ weights[:N_FEATURES], _steps(weights), x.shape[1]
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0] + steps[OUTSIDE]
    for i in range(1, n):
        forward[:, i] = _log_sum(forward[:, i - 1, :, None] + steps, 1) + scores[:, i]
    backward[:, -1] = steps[:, OUTSIDE]
    for i in range(n - 2, -1, -1):
        backward[:, i] = _log_sum(steps + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], 2)
    total = _log_sum(forward[:, -1] + backward[:, -1], 1)
    excess = np.eye(3)[tags] - np.exp(forward + backward - total[:, None, None])
    slope = np.zeros_like(weights)
    slope[:N_FEATURES] = np.einsum("rwf,rwt->ft", x, excess)
    slope[N_FEATURES + OUTSIDE] += excess[:, 0].sum(0)
    slope[N_FEATURES:, OUTSIDE] += excess[:, -1].sum(0)
    for i in range(1, n):
        np.add.at(slope, (N_FEATURES + tags[:, i - 1], tags[:, i]), 1)
        pairs = forward[:, i - 1, :, None] + steps + (scores[:, i] + backward[:, i])[:, None, :]
        slope[N_FEATURES:] -= np.exp(pairs - total[:, None, None]).sum(0)
    return slope


def train_field(runs: list[tuple[np.ndarray, np.ndarray]], turns: int = 200, rate: float = 0.3) -> np.ndarray:
    """Weights (features and steps, by tag) that make the tags of the runs likely, by adaptive gradient steps."""
    weights = np.zeros((N_FEATURES + 3, 3))
    squares = np.full_like(weights, 1e-6)
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for x, tags in runs:
        by_length.setdefault(len(x), []).append((x, tags))
    groups = [tuple(np.stack(part) for part in zip(*group)) for group in by_length.values()]
    for _ in range(turns):
        slope = sum(_slope(x, tags, weights) for x, tags in groups) / len(runs) - 1e-4 * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights


def learned_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """(start, end, kind) of runs of words that the field tags as secret."""
    out: list[tuple[int, int, str]] = []
    for x, words in open_runs(text):
        for (start, end), tag in zip(words, viterbi(x @ weights[:N_FEATURES], _steps(weights))):
            if tag == INSIDE:
                out[-1] = (out[-1][0], end, LEARNED)
            elif tag == BEGIN:
                out.append((start, end, LEARNED))
    return out


def practice_line(words: list[str], rng: random.Random) -> tuple[str, list[tuple[int, int, str]]]:
    """A line of the given words with one to four random keys or ordinary words with digits; the spans are those of the keys."""
    line, spans = "", []
    for _ in range(rng.choice([1, 1, 2, 4])):
        line += "".join(rng.choice(words) + " " for _ in range(rng.randrange(4)))
        if rng.random() < 0.4:
            line += rng.choice(_LEADS)
            key = "".join(rng.choices(rng.choice(_ALPHABETS), k=rng.randrange(16, 65)))
            spans.append((len(line), len(line) + len(key), LEARNED))
            line += key + " "
        else:
            a, b = rng.choice(words), rng.choice(words)
            word = rng.choice(_ORDINARY).format(a=a, b=b, A=a.title(), B=b.title(), n=rng.randrange(10 ** rng.randrange(1, 7)), d=rng.randrange(10, 29))
            line += (rng.choice(_LEADS) if rng.random() < 0.2 else "") + word + " "
    return line + rng.choice(words), spans


def _tags(words: list[tuple[int, int]], spans: list[tuple[int, int, str]]) -> np.ndarray:
    tags, last = [], None
    for start, end in words:
        span = next((s for s in spans if s[0] < end and start < s[1]), None)
        tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
        last = span
    return np.array(tags)


def fit_secret_field(df: DataFrame, text: str = "text", sample: int = SAMPLE_TEXTS, run_words: int = 20) -> np.ndarray:
    """Learn the weights from about ``sample`` different texts that have a word of a secret's shape.

    Half of them have a pattern's cue.  The texts with the smallest hashes are
    taken, so the choice doesn't depend on the order of rows or on copies, and
    only the sample leaves the tasks.  Texts of 20,000 characters or more don't
    teach, and of each run only the first ``run_words`` words do.  Without any
    such text all weights are zero and nothing is tagged.
    """
    text_of = F.col(text)
    shaped = df.where(text_of.rlike(_SHAPED) & (F.length(text_of) < 20_000)).select(
        text_of.alias("text"), F.xxhash64(text_of).alias("at"), text_of.rlike("(?i)passw|secret|token|api_?key|AKIA").alias("cue"))
    different = {r["cue"]: r["n"] for r in shaped.groupBy("cue").agg(F.approx_count_distinct("at").alias("n")).collect()}
    share = lambda cue: F.lit(sample / 2 / max(different.get(cue, 0), 1))
    chosen = shaped.where(F.col("at") / 2.0**64 + 0.5 <= F.when(F.col("cue"), share(True)).otherwise(share(False)))
    rows = sorted(chosen.dropDuplicates(["at"]).collect(), key=lambda r: r["at"])
    runs = []
    for r in rows:
        rng = random.Random(r["at"])
        plain = [w for w in _WORD.findall(r["text"]) if w.isalpha()] or ["a"]
        for body, spans in [(r["text"], pattern_spans(r["text"])), *(practice_line(plain, rng) for _ in range(PRACTICE_LINES))]:
            runs += [(x[:run_words], _tags(words[:run_words], spans)) for x, words in open_runs(body)]
    return train_field(runs) if runs else np.zeros((N_FEATURES + 3, 3))


def secret_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets by start and then kind; learned ones only where no pattern finds anything."""
    fixed = pattern_spans(text)
    starts, reach = [s[0] for s in fixed], [0, *accumulate((s[1] for s in fixed), max)]
    more = [s for s in learned_spans(text, weights) if reach[bisect_left(starts, s[1])] <= s[0]]
    return sorted(fixed + more, key=lambda s: (s[0], [*KINDS, LEARNED].index(s[2])))


def find_secrets(df: DataFrame, weights: np.ndarray, text: str = "text", result: str = "secrets") -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind) in code points, ends exclusive, by start and then kind.

    Learned spans that overlap a pattern's find are left out.  Null and empty
    texts have none, and all rows and other columns stay.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def find(texts: pa.Array) -> pa.Array:
        out = [[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(value.as_py() or "", weights)] for value in texts]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    return df.withColumn(result, find(F.col(text)))


def marked(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """The text with ``mark`` for each secret; one that starts inside another belongs to it."""
    pieces, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact_secrets(df: DataFrame, weights: np.ndarray, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace each secret in ``text`` by ``mark``; null texts, rows and other columns stay as they are."""
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([t and marked(t, secret_spans(t, weights), mark) for t in (value.as_py() for value in texts)], pa.string())

    return df.withColumn(text, redact(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of all documents, with a digest of those that the fixed patterns find."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_secret_field(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias("n_" + k) for k in KINDS],
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != LEARNED)).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
