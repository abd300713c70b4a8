"""Quality rules for documents, as DataFrame expressions only.

Two rules look at single documents: too few words, and too many words in
repeated five-word windows.  The third compares a document with its language:
how often it uses the kinds of characters and the most common short words,
measured by Jensen-Shannon distance from the average document of each
language in the table.  Text in a known language is near one of them; symbol
noise, tables of numbers and word salad are far from all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.tables import stored

SPACES = r"\x20\x09-\x0D"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Shorter texts say too little about their language and are not compared.
MIN_COMPARED_WORDS = 30
MAX_CHARACTER_DISTANCE = 0.22
# Below the distance of a text without common words (0.20 from Spanish); 99 % of texts labelled good are nearer.
MAX_WORD_DISTANCE = 0.19

# Least share of common words in the average text of a language; less isn't a language that they could tell.
MIN_COMMON_SHARE = 0.04
MAX_LANGUAGES = 64

# Kinds of characters, each by what it leaves out; white space is counted too, and all others are one more kind.
CHARACTER_KINDS = {"upper": "[^A-Z]+", "digit": "[^0-9]+", "accented": r"[^\x{80}-\x{10FFFF}]+", "symbol": "[^#*$%&|<>]+"}

# Frequent short words of English, French, German and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in",
    "le", "la", "les", "des", "et",
    "der", "die", "und", "das", "von",
    "el", "los", "que", "y", "con",
]


def _share(counts: list[Column], total: Column) -> Column:
    """Counts as shares of a total, with what is left as the last share."""
    rest = total - sum(counts[1:], counts[0])
    return F.array(*[c / F.greatest(total, F.lit(1)) for c in [*counts, rest]])


def _distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(left, right, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def _repeated_words(windows: Column) -> Column:
    """Number of words in windows whose hash occurs twice or more."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # both lists are in hash order, so equal windows are neighbours
    same = lambda p, i: F.coalesce(p["h"] == F.get(F.col("sorted"), i), F.lit(False))
    marked = F.filter(pairs, lambda p, i: same(p, i - 1) | same(p, i + 1))
    return F.sort_array(F.transform(marked, lambda p: p["i"]))


def document_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier one),
    ``n_repeat_words`` and the shares ``characters`` and ``common``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    only = lambda pattern: F.length(F.regexp_replace(body, pattern, ""))
    words = F.array_remove(F.split(body, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    out = df.withColumn("words", words).withColumn("lines", lines)
    hashed = F.transform("words", lambda w: F.xxhash64(w))
    found = F.filter("words", lambda w: w.isin(COMMON_WORDS))
    out = out.select(
        *df.columns, F.size("words").cast("long").alias("n_words"), hashed.alias("hashes"), found.alias("found"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(body).alias("n_chars_all"), only(f"[{SPACES}]+").cast("long").alias("word_chars"),
        *[only(p).cast("long").alias("n_" + kind) for kind, p in CHARACTER_KINDS.items()])
    kinds = [F.col("n_" + kind) for kind in CHARACTER_KINDS]
    out = out.withColumn("characters", _share([*kinds, F.col("n_chars_all") - F.col("word_chars")], F.col("n_chars_all")))
    window = F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW), lambda i: F.xxhash64(*[F.get(F.col("hashes"), i + k) for k in range(WINDOW)]))
    out = out.withColumn("windows", F.when(F.col("n_words") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")))
    counts = [F.size("found") - F.size(F.array_remove("found", w)) for w in COMMON_WORDS]
    out = out.withColumn("sorted", F.sort_array("windows")).withColumn("common", _share(counts, F.col("n_words")))
    # most texts repeat no window, which the sorted hashes alone tell
    repeats = F.size(F.array_distinct("sorted")) < F.size("sorted")
    out = out.withColumn("places", F.when(repeats, _repeated_words(F.col("windows"))))
    gaps = F.transform("places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("places"), i + 1) - p, F.lit(WINDOW))))
    repeated = F.coalesce(F.aggregate(gaps, F.lit(0), lambda s, x: s + x), F.lit(0)).cast("long")
    return out.select(*df.columns, "n_words", "word_chars", F.col("n_symbol").alias("n_symbols"), "n_dup_lines", repeated.alias("n_repeat_words"), "characters", "common")


def judged_documents(df: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for each document, with its distances from the nearest language.

    Languages are the levels of ``language``; their references are averages
    over all documents of at least MIN_COMPARED_WORDS words that pass the
    first two rules.  Null languages form one more level.  Levels whose
    average has hardly any common words, such as junk under a tag of its own,
    are no reference, and neither are those beyond the MAX_LANGUAGES largest.
    Without any reference nothing is compared.  Rows keep their number; other columns are
    left out.
    """
    measured = stored(document_measures(df.select(F.col(key), F.col(language).alias("language"), F.col(text).alias("text")), "text").drop("text"), "measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    sizes = {"characters": len(CHARACTER_KINDS) + 2, "common": len(COMMON_WORDS) + 1}
    means = {c: F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(c) for c, n in sizes.items()}
    levels = judged.where(~F.col("base_failed") & (F.col("n_words") >= MIN_COMPARED_WORDS)).groupBy("language").agg(F.count("*").alias("n"), *means.values())
    spoken = 1 - F.element_at("common", -1) >= MIN_COMMON_SHARE
    references = levels.where(spoken).orderBy(F.desc("n"), "language").limit(MAX_LANGUAGES).collect()
    nearest = {}
    for c in sizes:
        each = [_distance(F.col(c), F.array(*[F.lit(float(x)) for x in r[c]])) for r in references]
        nearest[c] = F.least(*each) if len(each) > 1 else each[0] if each else F.lit(0.0)
    judged = judged.withColumn("character_distance", nearest["characters"]).withColumn("word_distance", nearest["common"])
    near = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    kept = ~F.col("base_failed") & ((F.col("n_words") < MIN_COMPARED_WORDS) | near)
    return judged.select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "character_distance", "word_distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by length, repetition and distance from the languages of the table."""
    return judged_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
