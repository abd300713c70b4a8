"""All pairs of documents whose word n-grams overlap by a Jaccard similarity, and the groups they form.

Documents and n-grams form a sparse incidence matrix A; the overlaps are the
entries of A x A^T.  The product is taken in blocks of columns, and bounds
from the documents' sizes say which parts of it can be left out:

1. Two sets of sizes a <= b can only reach similarity t if they share t * b
   n-grams.  Under any fixed order of the n-grams, they then share ``m`` of
   the first b - t * b + m.  One pass over blocks of these columns counts how
   many of them each document shares with anyone; most documents share too few
   and drop out before any pair is formed.
2. The rest is ordered by frequency, rare n-grams first, and the same bound
   with m = 1 gives short rows.  In each column one document is paired with
   all others, which settles most groups of copies without all their pairs.
3. Where columns still hold more than one group, the documents paired with the
   same one are multiplied with each other in square blocks.  Only links
   between different groups leave a block.

Overlaps are always counted over the whole rows, so no link between groups is
lost and none is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabspark.llm.components import connected_components
from tabspark.llm.pretokens import binary_array
from tabspark.llm.tables import stored
from tabspark.llm.words import mix, windows, word_hashes
from tabspark.llm.workers import frees_memory
from tabspark.session import ship_package

# Share of a document's n-grams that must be shared among its first ones to stay in after step 1.
SHARED_PART = 0.08
# N-grams whose frequency is looked at for the order of step 2; more only saves time.
FREQUENT_NGRAMS = 50_000
# Rows and columns of the products of step 3.
PRODUCT_ROWS = 512
PRODUCT_COLUMNS = 4096


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; fewer words than ``size`` are one n-gram, no words none."""
    for _, hashes, counts in word_hashes(texts, lower=True):
        grams = windows(hashes, size)
        at = 0
        for n in counts.tolist():
            if n >= size:
                yield np.unique(grams[at : at + n - size + 1])
            else:
                yield mix(windows(hashes[at : at + n], n) + np.uint64(n)) if n else np.zeros(0, np.uint64)
            at += n


def _needed(n, percent: int):
    """Least overlap of a set of n with one at least as large: ceil(n * percent / 100)."""
    return -(-n * percent // 100)


def _shared_counts(rows: DataFrame, first_grams, blocks: int) -> DataFrame:
    """(key, shared): how many of each row's columns some other row has too, a product with ones in column blocks.

    ``first_grams`` turns an Arrow column into one array of hashes per row.
    Within a block 32 bits of a hash stand for it, so a count can be too high
    but never too low.
    """
    @frees_memory
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(first_grams(batch.column(1)))
            if not parts:
                continue
            grams, rows = np.concatenate(parts), np.repeat(batch.column(0).to_numpy(), [len(x) for x in parts])
            block = (mix(grams) % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            edge = np.searchsorted(block[order], np.arange(blocks + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(blocks, dtype=np.int32)), binary_array((grams[order] >> np.uint64(16)).astype("<u4"), edge * 4), binary_array(rows[order], edge * 8)],
                ["block", "grams", "keys"])

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, keys = [], []
        for batch in batches:
            grams += [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(1)]
            keys += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(2)]
        if not grams:
            return
        grams, keys = np.concatenate(grams), np.concatenate(keys)
        order = np.argsort(grams, kind="stable")
        grams, keys = grams[order], keys[order]
        same = grams[1:] == grams[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        key, n = np.unique(keys[shared], return_counts=True)
        block = (mix(key.view(np.uint64)) % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        edge = np.searchsorted(block[order], np.arange(blocks + 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks, dtype=np.int32)), binary_array(n[order].astype("<u4"), edge * 4), binary_array(key[order], edge * 8)], ["block", "grams", "keys"])

    @frees_memory
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, keys = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for batch in batches:
            counts += [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(1)]
            keys += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(2)]
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.bincount(which, np.concatenate(counts), len(key)).astype(np.int64))], ["key", "shared"])

    packed = "block int, grams binary, keys binary"
    counted = rows.mapInArrow(emit, packed).repartitionById(blocks, F.col("block")).mapInArrow(count, packed)
    return counted.repartitionById(blocks, F.col("block")).mapInArrow(add, "key long, shared long")


def _sharing_documents(docs: DataFrame, size: int, percent: int, blocks: int) -> DataFrame:
    """How many of its first n-grams each document shares with others (step 1)."""
    def first(texts: pa.Array) -> Iterator[np.ndarray]:
        for grams in ngram_sets(texts, size):
            yield grams[: len(grams) - _needed(len(grams), percent) + max(1, int(len(grams) * SHARED_PART))].copy()  # frees the rest

    return _shared_counts(docs.select("key", "text"), first, blocks)


def _sets(docs: DataFrame, sharing: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, n, digest, grams): grams only for documents that can have a link."""
    @frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digest, kept = [], [], []
            for grams, shared in zip(ngram_sets(batch.column(1), size), batch.column(2).to_pylist()):
                n.append(len(grams))
                stays = len(grams) > 0 and (shared or 0) >= max(1, int(len(grams) * SHARED_PART))
                digest.append(int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]) if stays else None)
                kept.append(grams.tobytes() if stays else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.int64()), pa.array(kept, pa.binary())], ["key", "n", "digest", "grams"])

    joined = docs.select("key", "text").join(sharing, "key", "left").select("key", "text", "shared")
    return joined.mapInArrow(read, "key long, n long, digest long, grams binary")


def _frequent(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams and their counts, at most FREQUENT_NGRAMS of them."""
    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gram, n = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(0)]), return_counts=True)
                often = n >= 4
                yield pa.RecordBatch.from_arrays([pa.array(gram[often].view(np.int64)), pa.array(n[often])], ["gram", "n"])

    top = sets.select("grams").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT_NGRAMS).toArrow()
    gram, n = top.column(0).to_numpy().view(np.uint64), top.column(1).to_numpy()
    order = np.argsort(gram)
    return gram[order], n[order]


def _rows(sets: DataFrame, percent: int) -> DataFrame:
    """(gram, key, n): the first n-grams of each set, rare ones first (step 2)."""
    frequent = sets.sparkSession.sparkContext.broadcast(_frequent(sets))

    @frees_memory
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, count = frequent.value
        for batch in batches:
            out, n = [], []
            for x in batch.column(1):
                grams = np.frombuffer(x.as_buffer(), np.uint64)
                if len(gram):
                    at = np.minimum(np.searchsorted(gram, grams), len(gram) - 1)
                    grams = grams[np.argsort(np.where(gram[at] == grams, count[at], 0), kind="stable")]
                out.append(grams[: len(grams) - _needed(len(grams), percent) + 1])
                n.append(len(grams))
            if out:
                sizes = [len(x) for x in out]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), sizes)), pa.array(np.repeat(np.array(n), sizes))], ["gram", "key", "n"])

    return sets.select("key", "grams").mapInArrow(emit, "gram long, key long, n long")


@F.arrow_udf(LongType())
def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of two sorted sets of 64-bit hashes."""
    out = []
    for a, b in zip(left, right):
        x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        if len(x) > len(y):
            x, y = y, x
        out.append(int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()))
    return pa.array(out, pa.int64())


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the sizes of the intersection and the union of each pair (a, b)."""
    side = lambda x: sets.select(F.col("key").alias(x), F.col("grams").alias("grams_" + x), F.col("n").alias("n_" + x))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("overlap", overlap("grams_a", "grams_b"))
    union = F.col("n_a") + F.col("n_b") - F.col("overlap")
    return both.select("a", "b", "overlap", union.alias("united"))


def group_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Overlaps of all pairs of a few sets: the product of their incidence matrix with itself, a block of columns at a time."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], np.float32)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    for at in range(0, columns, PRODUCT_COLUMNS):
        lo, hi = np.searchsorted(column, [at, at + PRODUCT_COLUMNS])
        part = np.zeros((len(sets), min(PRODUCT_COLUMNS, columns - at)), np.float32)
        part[row[lo:hi], column[lo:hi] - at] = 1
        out += part @ part.T
    return out


def _links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents of one ``lead`` but different components.

    The members of a lead are dealt into blocks of about PRODUCT_ROWS, and
    each pair of blocks is a task's product.  Only links leave it.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def product(rows: list[tuple]) -> list[tuple[int, int]]:
        key, part = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
        if (part == part[0]).all():
            return []
        grams = [np.frombuffer(r[5], np.uint64) for r in rows]
        n = np.array([len(x) for x in grams])
        overlaps = group_overlaps(grams)
        linked = (100 * overlaps >= percent * (n[:, None] + n[None, :] - overlaps)) & (part[:, None] != part[None, :])
        a, b = np.nonzero(np.triu(linked))
        return list(zip(key[a].tolist(), key[b].tolist()))

    @frees_memory
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = [pair for _, block in groupby(rows, lambda r: r[:3]) for pair in product(list(block))]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], schema=schema)

    blocks = members.groupBy("lead").agg(F.ceil(F.count("*") / PRODUCT_ROWS).cast("int").alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    own = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    dealt = members.join(blocks.select("lead", "blocks"), "lead").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("lead", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "component")
    filled = dealt.join(sets.select("key", "grams"), "key").select("lead", "i", "j", "key", "component", "grams")
    return filled.repartition("lead", "i", "j").sortWithinPartitions("lead", "i", "j").mapInArrow(links, "a long, b long")


def linked_groups(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    Gives (key, n_shingles, component_id): the size of the set and the
    smallest key that links lead to, the document's own included.  A-Z count
    as a-z.  Documents without words, null texts included, link with nothing.
    The key is a long; rows with a null key link with nothing, and other
    columns are left out.
    """
    spark = df.sparkSession
    ship_package(spark)
    docs = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharing = _sharing_documents(docs.where("key is not null"), size, percent, blocks)
    every = stored(_sets(docs, sharing, size, percent), "ngram-sets")
    able = every.where("digest is not null and key is not null")
    # equal sets are one node, named after their smallest key
    nodes = stored(able.groupBy("digest").agg(F.min("key").alias("key")), "ngram-nodes")
    sets = stored(able.join(nodes.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("key", "n", "grams"), "ngram-nodes")
    whole = _shared_counts(sets.select("key", "grams"), lambda column: (np.frombuffer(x.as_buffer(), np.uint64) for x in column), blocks)
    rows = stored(_rows(sets, percent).join(whole, "key").where(100 * F.col("shared") >= percent * F.col("n")), "ngram-rows")

    # the row with the fewest n-grams of its own is most like the original of a group of copies
    first = rows.groupBy("gram").agg(F.min_by(F.struct(F.col("key").alias("a"), F.col("n").alias("n_a")), F.struct(F.col("n") - F.col("shared"), "key")).alias("f"), F.count("*").alias("held"))
    first = stored(first.where("held > 1").select("gram", "f.a", "f.n_a"), "ngram-firsts")
    star = rows.join(first, "gram").where((F.col("key") != F.col("a")) & (100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")))
    settled = stored(_measured(star.select("a", F.col("key").alias("b")).distinct(), sets), "ngram-pairs")
    is_link = F.col("overlap") * 100 >= F.col("united") * percent
    groups = connected_components(settled.where(is_link), "a", "b")

    grouped = rows.select("gram", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    mixed = grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    leads = first.join(mixed, "gram", "left_semi").select("gram", F.col("a").alias("lead"))
    members = stored(grouped.join(leads, "gram").where("key != lead").select("lead", "key", "component").distinct(), "ngram-members")
    links = settled.where(is_link).select("a", "b").unionByName(_links_between_groups(members, sets, percent))
    groups = connected_components(links, "a", "b")

    named = nodes.join(groups.withColumnRenamed("node", "key"), "key", "left").select("digest", F.coalesce("component", "key").alias("component"))
    return (every.join(named, "digest", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of at least 0.8."""
    return linked_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
