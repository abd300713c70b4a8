"""Token ids as Parquet list columns, laid out for selective reads.

Rows lie in key order over all files, so a reader that wants a few documents
skips row groups by their key range and pages by the page index.  Sizes and
places are columns of their own, so offsets can be worked out without reading
any tokens.  Ids are dictionary encoded; keys and places are delta encoded.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabspark.llm.pretokens import id_column
from tabspark.llm.vocabulary import library_encoder, read_vocabulary, vocabulary_path
from tabspark.session import scratch_path, ship_package

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
_PART_BITS = 33  # monotonically_increasing_id keeps the partition number above these


def write_token_table(df: DataFrame, path: str, vocabulary_file: str, key: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Tokenise ``text`` and write (key, place, n_tokens, ids) in ascending key order to a new folder.

    ``end_id`` follows each document's ids; null and empty texts are just
    that.  Null keys come first, repeated keys stay next to each other and
    other columns are left out.
    """
    spark = df.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        column = id_column(library_encoder(vocabulary.value), texts, end_id)
        ends = np.frombuffer(column.buffers()[1], np.int32)[: len(column) + 1] // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(column.buffers()[2] or b"", np.int32), pa.int32()))

    ordered = df.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    table = ordered.select(key, F.monotonically_increasing_id().alias("place"), encode(F.col(text)).alias("ids"))
    (table.select(key, "place", F.size("ids").alias("n_tokens"), "ids").write
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true").option("compression", "zstd").parquet(path))


@F.arrow_udf(LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids, taken as little-endian unsigned 32-bit integers."""
    ends = ids.offsets.to_numpy()
    values = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
    return pa.array([zlib.crc32(values[a * 4 : b * 4]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())


def with_starts(table: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids of all documents before this one in the table.

    Each written partition is totalled first (one small row each); the
    running sum then stays inside a partition.
    """
    part = F.shiftrightunsigned("place", _PART_BITS)
    totals = table.groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("total"))
    before = totals.select("part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (table.withColumn("part", part).join(F.broadcast(before), "part")  # one row for each partition of the write
            .withColumn("start", F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).drop("part", "before"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids as a token table, read it back and give each document's place and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = scratch_path(spark, "token-table")
    write_token_table(docs, path, vocabulary_path("word_bpe_49k.json"))
    table = spark.read.parquet(path)
    sums = table.select("doc_id", "place", F.col("n_tokens").cast("long").alias("n_tokens"), ids_checksum("ids").alias("ids_crc32"))
    return with_starts(sums).select("doc_id", "start", "n_tokens", "ids_crc32")
