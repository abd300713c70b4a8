"""An append-only log of micro-batch outputs that tolerates replays.

``foreachBatch`` may run a batch again after a failure.  Each batch writes
into ``<root>/batch=<query>-<id>/attempt-<uuid>`` through Spark's commit protocol;
a batch that already has a finished attempt is not written again, and
readers take exactly one finished attempt per batch.  Batches are numbered
by query, so a second query, or one with a new checkpoint, adds to the log.  Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _finished_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    fs, p = _fs(spark, batch_dir)
    if not fs.exists(p):
        return None
    attempts = sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())
    for a in attempts:
        f, s = _fs(spark, a + "/_SUCCESS")
        if f.exists(s):
            return a
    return None


def query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The identity that a streaming query keeps in its checkpoint folder from its first start on."""
    return json.loads(spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0])["id"]


def write_batch(df: DataFrame, root: str, query: str, batch_id: int) -> None:
    spark = df.sparkSession
    batch_dir = f"{root.rstrip('/')}/batch={query}-{batch_id:012d}"
    if _finished_attempt(spark, batch_dir) is not None:
        return
    df.write.mode("errorifexists").parquet(f"{batch_dir}/attempt-{uuid.uuid4().hex}")


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches of the log, one finished attempt each (an empty frame when there are none)."""
    fs, p = _fs(spark, root)
    paths = []
    if fs.exists(p):
        for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
            if st.isDirectory() and st.getPath().getName().startswith("batch="):
                a = _finished_attempt(spark, st.getPath().toString())
                if a is not None:
                    paths.append(a)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
