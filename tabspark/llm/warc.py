"""Writing and reading web archives (WARC 1.1) with Spark's own readers and writers.

Pages become response records, or revisit records where a later page has the
same payload.  Payloads are framed in chunks, and records longer than a
segment are split: continuation records name the first by its identifier.
Reading gathers the segments of a record by that identifier, puts them in
order, checks the total length and undoes the chunks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tabspark.session import scratch_path, ship_package

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 2000  # with SEGMENT_BYTES this bounds a file, and so the memory of its reader
MIN_REVISIT_BYTES = 1000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def _chunked(payload: Column) -> Column:
    """Chunked transfer framing of a binary column, as text."""
    chunks = F.transform(F.sequence(F.lit(0), F.length(payload) - 1, F.lit(CHUNK_BYTES)), lambda at: F.substr(payload, at + 1, F.lit(CHUNK_BYTES)))
    framed = F.transform(chunks, lambda c: F.concat(F.lower(F.hex(F.length(c).cast("long"))), F.lit("\r\n"), c.cast("string"), F.lit("\r\n")))
    return F.when(F.length(payload) > 0, F.concat(F.array_join(framed, ""), F.lit("0\r\n\r\n"))).otherwise(F.lit("0\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", html: str = "html") -> None:
    """Write a record for each page to gzip-compressed archive files in the new folder ``path``.

    The payload is ``html`` in UTF-8, empty if null.  Of the pages with equal
    payloads of at least MIN_REVISIT_BYTES, that with the largest key is the
    response and the others refer to it.  Repeated rows give equal records,
    which are read as a row each.  Other columns are left out.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("page"), F.coalesce(F.col(uri), F.lit("")).alias("uri"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    last = rows.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    rows = rows.join(last, "digest", "left")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))
    revisit = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    size = F.length("payload").cast("string")
    block = F.when(revisit, F.concat(F.lit(_HTTP + "Content-Length: "), size, F.lit("\r\n\r\n"))).otherwise(F.concat(F.lit(_HTTP + "Transfer-Encoding: chunked\r\n\r\n"), _chunked(F.col("payload"))))
    rows = rows.select("page", "uri", "digest", "first", revisit.alias("revisit"), name(F.col("page")).alias("id"), name(F.col("first")).alias("origin"), block.cast("binary").alias("block"))
    segments = rows.withColumn("n", F.greatest(F.ceil(F.length("block") / SEGMENT_BYTES), F.lit(1)).cast("int")).withColumn("number", F.explode(F.sequence(F.lit(1), F.col("n"))))
    part = F.substr("block", (F.col("number") - 1) * SEGMENT_BYTES + 1, F.lit(SEGMENT_BYTES))
    head = lambda field, value, when=None: F.when(F.lit(True) if when is None else when, F.concat(F.lit(field + ": "), value.cast("string"), F.lit("\r\n"))).otherwise("")
    first, split = F.col("number") == 1, F.col("n") > 1
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        head("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        head("WARC-Record-ID", F.when(first, F.col("id")).otherwise(F.concat(F.lit("<urn:segment:"), F.col("number").cast("string"), F.lit(":"), F.substr("id", F.lit(2))))),
        head("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        head("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", "")),
        head("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        head("WARC-Refers-To", F.col("origin"), first & F.col("revisit")),
        head("WARC-Segment-Number", F.col("number"), split),
        head("WARC-Segment-Origin-ID", F.col("id"), ~first),
        head("WARC-Segment-Total-Length", F.length("block"), split & (F.col("number") == F.col("n"))),
        head("Content-Length", F.length(part)), F.lit("\r\n"), part.cast("string"))
    # the writer's line separator is the two empty lines that end a record
    segments.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = (line.partition(":") for line in data[at:end].decode("utf-8").split("\r\n")[1:])
        fields = {name.lower(): value.strip() for name, _, value in lines}
        size = int(fields["content-length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def unchunk(body: bytes) -> bytes:
    """Undo chunked transfer framing; trailing fields are dropped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _unzip(data: bytes) -> bytes:
    out = []
    while data:
        member = zlib.decompressobj(31)
        out.append(member.decompress(data) + member.flush())
        data = member.unused_data
    return b"".join(out)


def _records(files: DataFrame, segmented: bool) -> DataFrame:
    """Records of archive files that are split into segments, or those that are not."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for f, block in parse_records(_unzip(content.as_py())):
                    if ("warc-segment-number" in f) != segmented:
                        continue
                    total = f.get("warc-segment-total-length")
                    rows.append({"record_id": f.get("warc-segment-origin-id", f["warc-record-id"]), "record_type": f["warc-type"], "refers_to": f.get("warc-refers-to"),
                                 "uri": f.get("warc-target-uri"), "number": int(f.get("warc-segment-number", 1)), "total": int(total) if total else None, "block": block})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
    return files.select("content").mapInArrow(parse, "record_id string, record_type string, refers_to string, uri string, number int, total long, block binary")


@F.arrow_udf(BinaryType())
def http_payload(blocks: pa.Array) -> pa.Array:
    """Body of an HTTP message without its transfer framing."""
    out = []
    for block in blocks:
        head, _, body = (block.as_py() or b"").partition(b"\r\n\r\n")
        out.append(unchunk(body) if b"transfer-encoding: chunked" in head.lower() else body)
    return pa.array(out, pa.binary())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, uri, http, payload) of all records in a folder of archives.

    ``http`` is the head of the message.  A record whose segments don't add up
    to the stated length, or lack one, has a null head and payload.  Equal
    copies of a record are a row each.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path)
    whole = _records(files, False).select("record_id", "record_type", "refers_to", "uri", "block")
    parts = _records(files, True).groupBy("record_id").agg(
        F.max(F.when(F.col("number") == 1, F.col("record_type"))).alias("record_type"), F.max("refers_to").alias("refers_to"), F.max("uri").alias("uri"),
        F.max("total").alias("total"), F.greatest(F.count_if(F.col("number") == 1), F.lit(1)).alias("copies"), F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    complete = (F.length(joined) == F.col("total")) & (F.size("parts") == F.element_at("parts", -1)["number"])
    parts = parts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    every = whole.unionByName(parts.select("record_id", "record_type", "refers_to", "uri", F.when(complete, joined).alias("block")))
    head = F.substring_index(F.substr("block", F.lit(1), F.lit(4096)).cast("string"), "\r\n\r\n", 1)
    return every.select("record_id", "record_type", "refers_to", "uri", head.alias("http"), F.when(F.col("block").isNotNull(), http_payload("block")).alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and give each page's payload size, digest and kind of record."""
    path = scratch_path(spark, "warc")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archive(spark, path)
    part = lambda c, i: F.split_part(F.col(c), F.lit(":"), F.lit(i))
    stated = F.regexp_extract("http", r"Content-Length: (\d+)", 1)
    revisit = F.col("record_type") == "revisit"
    return records.select(
        part("record_id", 3).try_cast("long").alias("page_id"),
        F.when(revisit, stated.try_cast("long")).otherwise(F.length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.rtrim(part("record_id", 4), F.lit(">"))).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", part("refers_to", 3).try_cast("long").alias("refers_to"))
