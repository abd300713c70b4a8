"""Document fingerprints as invertible Bloom lookup sketches, in DataFrame expressions only.

A paragraph (cut at line and sentence ends) is hashed to a 64-bit digest and
put into one cell of each of three subtables.  A cell keeps a count and the
exclusive or of its digests.  Two sketches subtract cell by cell, and what two
versions share cancels.  A cell left with one digest gives it away; taking
that out of its other cells frees more, until all differing paragraphs are
known.  Their number gives the likeness of the versions.  If anything is left
in a cell, the pair is sketched again with more cells and another hash seed.

The fingerprint is the sketch of fixed size.  It can only list few
differences, so a pair also has a sketch whose size follows the number of
paragraphs.  Cells are rows and only cells in use exist, so the larger one
costs no more, and few pairs need a second pass over their texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.llm.tables import stored

FINGERPRINT_CELLS = 8  # in each of the three subtables
PEELS = 7
RANGE_BYTES = 4 << 20  # text that one task sketches; its cells take many times as much memory
_OWN, _EDITED, _PAIR_EDITED, _PAIR_NEXT, _FACTS = range(5)
_FIRST = -(2**63)


def _digest(paragraph: Column) -> Column:
    """48 bits of a hash and 16 bits that check them."""
    high = F.shiftleft(F.xxhash64(paragraph), 16)
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(0xFFFF))


def _is_digest(key: Column) -> Column:
    return F.xxhash64(F.shiftleft(F.shiftrightunsigned(key, 16), 16)).bitwiseAND(0xFFFF) == key.bitwiseAND(0xFFFF)


def _cell(key: Column, table: Column, cells: Column, seed: Column) -> Column:
    return (table * cells + F.pmod(F.xxhash64(key, (table + 3 * seed).cast("int")), cells)).cast("long")


def _digests(text: Column) -> Column:
    return F.array_distinct(F.transform(F.filter(F.split(text, r"(?<=[.!?])\s+|\n"), lambda p: p != ""), _digest))


def _with_next(df: DataFrame) -> DataFrame:
    """Add the next row's text and digests in order of ``place`` and text; the first row follows the last.

    ``row`` numbers the rows of a range, as a place can hold several.  Rows are dealt into ranges of ``place`` of similar size.  The first row of
    a range is also sent, as a guest, to the range before.  Each range is a
    partition of its own, and there are more of them the more text there is.
    """
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / RANGE_BYTES))
    cuts = df.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))
    steps = [2**i for i in range(len(cuts).bit_length(), -1, -1)]
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    # binary search for the number of cuts up to the row's place
    search = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when((at + step <= len(cuts)) & (F.get(bounds, at + step - 1) <= F.col("place")), at + step).otherwise(at))
    dealt = df.withColumn("range", search)
    firsts = sorted((r["place"], r["range"]) for r in dealt.select("range", "place").groupBy("range").agg(F.min("place").alias("place")).collect())  # one for each range
    before = {place: firsts[i - 1][1] for i, (place, _) in enumerate(firsts)}
    guest_of = F.get(F.array(*[F.lit(r) for r in before.values()]).cast("array<int>"), F.array_position(F.array(*[F.lit(p) for p in before]).cast("array<bigint>"), F.col("place")).cast("int") - 1) if before else F.lit(None).cast("int")
    homes = F.array(F.struct(F.col("range"), F.lit(0).alias("guest")), F.struct(guest_of.alias("range"), F.lit(1).alias("guest")))
    rows = dealt.withColumn("home", F.explode(F.filter(homes, lambda h: h["range"].isNotNull()))).drop("range").select("*", "home.range", "home.guest").drop("home")
    rows = rows.repartitionById(len(cuts) + 1, F.col("range"))
    order = Window.partitionBy("range").orderBy("guest", "place", "text")
    ahead = rows.withColumn("row", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order)).withColumn("next_own", F.lead("own").over(order)).withColumn("next_place", F.lead("place").over(order))
    return ahead.where("guest = 0")


def _sketched(rows: DataFrame, attempt: int) -> DataFrame:
    """Sketch and peel all rows (place, text); ``failed`` tells where peeling left something.

    ``pair`` stands for the row's text and the row after it.  Each further
    attempt has eight times the cells for a pair and another hash seed.
    """
    rows = _with_next(rows.withColumn("own", _digests(F.col("text"))))
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - quarter), F.substr("next_text", F.lit(1), quarter))
    rows = rows.select("range", "row", "place", "next_place", F.xxhash64("text", "next_place", "next_text").alias("pair"), size.cast("long").alias("n_chars"), "own", "next_own", edited.alias("edited"))
    rows = rows.withColumn("changed", _digests(F.col("edited"))).withColumn("sha", F.sha2(F.col("edited").cast("binary"), 256)).drop("edited")

    # one row for each digest, kind of sketch and sign; facts about the document travel as rows too
    entry = lambda kind, sign, cells: lambda k: F.struct(F.lit(kind).alias("kind"), F.lit(sign).alias("sign"), k.alias("key"), cells.cast("long").alias("cells"))
    room = lambda other: F.pow(F.lit(2), F.ceil(F.log2(F.size("own") + F.size(other) + 1)) + 2 + 3 * attempt)
    fixed = F.lit(FINGERPRINT_CELLS)
    shas = [F.conv(F.substr("sha", F.lit(16 * i + 1), F.lit(16)), 16, -10).cast("long") for i in range(4)]
    facts = [*shas, F.col("n_chars"), *[F.size(c).cast("long") for c in ("own", "changed", "next_own")], F.col("place"), F.col("next_place"), F.col("pair")]
    entries = F.concat(
        F.transform("own", entry(_OWN, 1, fixed)), F.transform("changed", entry(_EDITED, 1, fixed)),
        F.transform("own", entry(_PAIR_EDITED, 1, room("changed"))), F.transform("changed", entry(_PAIR_EDITED, -1, room("changed"))),
        F.transform("own", entry(_PAIR_NEXT, 1, room("next_own"))), F.transform("next_own", entry(_PAIR_NEXT, -1, room("next_own"))),
        F.array(*[F.struct(F.lit(_FACTS).alias("kind"), F.lit(i).alias("sign"), x.alias("key"), F.lit(1).cast("long").alias("cells")) for i, x in enumerate(facts)]))
    flat = rows.select("range", "row", F.explode(entries).alias("e")).select("range", "row", "e.*")
    tables = F.when(F.col("kind") == _FACTS, F.array(F.lit(0))).otherwise(F.array(*map(F.lit, range(3))))
    pair = F.col("kind").isin(_PAIR_EDITED, _PAIR_NEXT)
    cells = flat.withColumn("table", F.explode(tables)).select(
        "range", "row", "kind", "cells", F.when(F.col("kind") == _FACTS, F.col("sign").cast("long")).otherwise(_cell(F.col("key"), F.col("table"), F.col("cells"), F.when(pair, attempt).otherwise(0))).alias("cell"), F.col("sign").cast("long").alias("n"), "key")

    # everything of a document is in one range, so none of these groupings moves rows
    group = lambda frame: frame.groupBy("range", "row", "kind", "cells", "cell").agg(F.sum("n").alias("n"), F.bit_xor("key").alias("key"))
    cells = group(cells)
    for turn in range(PEELS):
        table = turn % 3
        single = pair & (F.col("cell") >= table * F.col("cells")) & (F.col("cell") < (table + 1) * F.col("cells")) & (F.abs("n") == 1) & _is_digest(F.col("key"))
        # a found digest leaves its three cells and is counted in cell -1
        found = F.array(F.struct(F.lit(-1).cast("long").alias("cell"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("key")),
                        *[F.struct(_cell(F.col("key"), F.lit(t), F.col("cells"), F.lit(attempt)).alias("cell"), (-F.col("n")).alias("n"), F.col("key").alias("key")) for t in range(3) if t != table])
        stay = F.array(F.struct("cell", "n", "key"))
        cells = cells.where(~pair | (F.col("n") != 0) | (F.col("key") != 0))
        cells = group(cells.select("range", "row", "kind", "cells", F.explode(F.when(single, found).otherwise(stay)).alias("c")).select("range", "row", "kind", "cells", "c.*"))

    fact = lambda i: F.max(F.when((F.col("kind") == _FACTS) & (F.col("cell") == i), F.col("key")))
    text_of = lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")
    sketch = lambda kind: F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("cell", "n", "key")))), lambda c: F.concat_ws(".", F.hex(c["cell"]), F.hex(c["n"]), text_of(c["key"]))), "-")
    differing = lambda kind: F.coalesce(F.sum(F.when((F.col("kind") == kind) & (F.col("cell") == -1), F.col("n"))), F.lit(0))
    # two digests of opposite sign in one cell count 0, but their key shows
    left = pair & (F.col("cell") >= 0) & ((F.col("n") != 0) | (F.col("key") != 0))
    out = cells.groupBy("range", "row").agg(
        *[fact(i).alias(f"f{i}") for i in range(len(facts))], sketch(_OWN).alias("fingerprint"), sketch(_EDITED).alias("edited_fingerprint"),
        differing(_PAIR_EDITED).alias("d_edited"), differing(_PAIR_NEXT).alias("d_next"), F.max(left).alias("failed"))

    def likeness(other: str, differ: str) -> Column:
        both = F.col("f5") + F.col(other)
        return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), (both - F.col(differ)) / (both + F.col(differ))))

    return out.select(
        F.col("f8").alias("place"), F.col("f9").alias("next_place"), F.col("f10").alias("pair"), "failed", F.col("f4").alias("n_chars"), F.concat(*[text_of(F.col(f"f{i}")) for i in range(4)]).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", likeness("f6", "d_edited").alias("near_edited"), likeness("f7", "d_next").alias("near_next"))


def fingerprint_versions(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare them.

    In the edited version the last quarter of the characters is replaced by
    the first as many of the next document's, by ascending key and text.  Gives (key,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next); likeness is the share of common paragraphs, 1 for two texts
    without any.  Null texts are empty, null keys come first, keys are whole
    numbers, every row gives one row even if its key repeats, and other columns
    are left out.
    """
    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(_FIRST)).alias("place"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tried = stored(_sketched(rows, 0), "sketches")
    done, attempt = tried.where("not failed"), 0
    failed = stored(tried.where("failed").select("place", "next_place", "pair"), "failed-sketches")
    while not failed.isEmpty():
        attempt += 1
        # with all rows of both places, each failed row is followed by the same row as before
        places = failed.select(F.explode(F.array("place", "next_place")).alias("place"))
        rows = stored(rows.join(places, "place", "left_semi"), "failed-texts")
        tried = stored(_sketched(rows, attempt).join(failed.select("place", "pair"), ["place", "pair"], "left_semi"), "sketches")
        done = done.unionByName(tried.where("not failed"))
        failed = stored(tried.where("failed").select("place", "next_place", "pair"), "failed-sketches")
    return done.select(F.when(F.col("place") != _FIRST, F.col("place")).alias(key), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and their edited versions."""
    return fingerprint_versions(spark.read.parquet(f"{data_dir}/documents.parquet"))
