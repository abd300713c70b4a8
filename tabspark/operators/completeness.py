"""A profile of every column of a table, and which columns cost the rows that incomplete ones are dropped for.

Rows are counted by which of their columns are missing.  There are few such
patterns, so one scan gives each column's gaps, and how many rows it alone makes
incomplete, beside its other figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.columns import nan_to_null_all, quoted


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.NumericType):
        return "number"
    return "time" if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)) else "text"


def _as_text(column: Column, data_type: T.DataType) -> Column:
    """Equal values have equal text, different ones don't; 0 and -0 are equal."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        column = F.when(column == 0, F.lit(0).cast(data_type)).otherwise(column)
    return column.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, in whatever number and type it has them, also if there are no rows.

    ``kind`` is number, time or text; NaN counts as NULL.  ``n_only_gap`` counts
    the rows where this column is NULL and no other is, ``n_distinct`` the
    different values, exactly.  ``mean``, ``min`` and ``max`` are for numbers.
    """
    fields = df.schema.fields
    known = df.sparkSession.createDataFrame([(i, f.name, _kind(f.dataType)) for i, f in enumerate(fields)], "place int, column_name string, kind string")
    columns = [quoted(f.name) for f in fields]
    clean = nan_to_null_all(df).select(*[c.alias(f"c{i}") for i, c in enumerate(columns)])
    figures = []
    for i, f in enumerate(fields):
        number = F.col(f"c{i}").cast("double") if _kind(f.dataType) == "number" else F.lit(None).cast("double")
        figures.append(F.struct(F.lit(i).alias("place"), F.sum(number).alias("sum"), F.min(number).alias("least"), F.max(number).alias("most")))
    patterns = clean.groupBy(F.array(*[F.col(c).isNull() for c in clean.columns]).alias("gaps")).agg(F.count("*").alias("n"), F.array(*figures).alias("figures"))
    gap = F.get("gaps", F.col("f.place"))
    alone = gap & (F.size(F.filter("gaps", lambda g: g)) == 1)
    each = patterns.select("n", "gaps", F.explode("figures").alias("f")).groupBy("f.place").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(gap, F.col("n")).otherwise(0)).alias("n_null"), F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_only_gap"),
        F.sum("f.sum").alias("sum"), F.min("f.least").alias("min"), F.max("f.most").alias("max"))
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), _as_text(F.col(f"c{i}"), f.dataType).alias("value")) for i, f in enumerate(fields)]))
    distinct = clean.select(values.alias("v")).select("v.*").where("value is not null").distinct().groupBy("place").agg(F.count("*").alias("n_distinct"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    held = F.col("n_rows") - F.col("n_null")
    return known.join(each, "place", "left").join(distinct, "place", "left").select(
        "column_name", "kind", *map(count, ["n_rows", "n_null", "n_only_gap", "n_distinct"]), (F.col("sum") / F.nullif(held, F.lit(0))).alias("mean"), "min", "max")
