"""Reading delimited text into a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV with a header into ``schema``.

    Fields holding the delimiter or a quote are wrapped in double quotes with
    inner quotes doubled; an empty unquoted field is NULL; surrounding
    spaces inside fields are kept; a byte-order mark before the header is
    skipped with the header line.  Malformed rows fail the read rather than
    being silently dropped.  Files stay splittable (records do not span lines).
    """
    return (spark.read.schema(schema)
            .option("header", header)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))
