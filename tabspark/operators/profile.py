"""Summaries of one table: ranges, group means, distinct values, modes, counts.

Each is a single aggregation (partial aggregation before the shuffle, so a
hot group costs one row per task) followed by work on the small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.columns import any_null, quoted

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in set(exclude)]


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of a table (one row)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).alias("n_columns"))


def value_range(df: DataFrame, col: str | Column) -> DataFrame:
    c = quoted(col) if isinstance(col, str) else col
    return df.agg(F.min(c).alias("min"), F.max(c).alias("max"), F.count(c).alias("n"))


def group_mean(df: DataFrame, by: str | Sequence[str], col: str, mean_name: str = "mean",
               n_name: str = "n", drop_empty: bool = True) -> DataFrame:
    """Mean of non-null ``col`` per group (NULL group keys dropped) with the count of those values."""
    by = [by] if isinstance(by, str) else list(by)
    keyed = df.where(~any_null(by))
    out = keyed.groupBy(*[quoted(b) for b in by]).agg(F.avg(quoted(col)).alias(mean_name), F.count(quoted(col)).alias(n_name))
    return out.where(F.col(n_name) > 0) if drop_empty else out


def group_mean_all(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Mean of each listed column per level of ``by``, in long form (by_column, level, column, mean, n)."""
    aggs = [F.avg(quoted(c)).alias(f"m{i}") for i, c in enumerate(cols)]
    wide = df.where(quoted(by).isNotNull()).groupBy(quoted(by).alias("level")).agg(F.count(F.lit(1)).alias("n"), *aggs)
    stack = ", ".join(f"'{c}', m{i}" for i, c in enumerate(cols))
    return wide.select(
        F.lit(by).alias("by_column"), F.col("level").cast("string").alias("level"), "n",
        F.expr(f"stack({len(cols)}, {stack}) as (column, mean)"),
    ).select("by_column", "level", "column", "mean", "n")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(quoted(col)).distinct()


def count_distinct(df: DataFrame, col: str, null_counts: bool = False) -> DataFrame:
    """Exact distinct count; with ``null_counts`` a missing value counts as one more value."""
    c = quoted(col)
    expr = F.count_distinct(c)
    if null_counts:
        expr = expr + F.max(c.isNull().cast("int"))
    return df.agg(expr.cast("long").alias("n_distinct"))


def value_counts(df: DataFrame, col: str, name: str = "n", rank: bool = False) -> DataFrame:
    """Rows per non-null value; with ``rank`` also 1 = most frequent (ties by value ascending)."""
    counts = df.where(quoted(col).isNotNull()).groupBy(quoted(col)).agg(F.count(F.lit(1)).alias(name))
    if rank:
        # one row per distinct value: the window runs over the small counted table
        w = Window.orderBy(F.desc(name), F.asc(col))
        counts = counts.withColumn("rank", F.row_number().over(w))
    return counts


def modes(df: DataFrame, col: str, value_name: str | None = None) -> DataFrame:
    """Every non-null value tied for the highest count, with that count."""
    counts = value_counts(df, col)
    top = counts.agg(F.max("n").alias("__top"))
    out = counts.join(F.broadcast(top), F.col("n") == F.col("__top")).drop("__top")
    return out.withColumnRenamed(col, value_name) if value_name else out


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, max, min and sample deviation of each column over its non-null values (one row per column)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(quoted(c)).alias(f"n{i}"), F.avg(quoted(c)).alias(f"a{i}"), F.max(quoted(c)).cast("double").alias(f"x{i}"),
                 F.min(quoted(c)).cast("double").alias(f"i{i}"), F.stddev_samp(quoted(c)).alias(f"s{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, a{i}, x{i}, i{i}, s{i}" for i, c in enumerate(cols))
    out = wide.select(F.expr(f"stack({len(cols)}, {stack}) as (column, n, mean, max, min, sd)"))
    return out.select("column", "n", "mean", "max", "min", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"))


def class_balance(df: DataFrame, label: str, share_scale: float = 1.0, share_name: str = "share") -> DataFrame:
    """Count of each non-null class and its share of the total (``share_scale=100`` gives percent)."""
    counts = df.where(quoted(label).isNotNull()).groupBy(quoted(label)).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        quoted(label), "n", (F.lit(share_scale) * F.col("n") / F.col("__total")).alias(share_name)
    )


def top_k_groups(df: DataFrame, by: str, col: str, k: int = 5, mean_name: str = "mean", n_name: str = "n") -> DataFrame:
    """The ``k`` groups with the highest mean of ``col``, ranked 1..k, ties broken by group key ascending."""
    means = group_mean(df, by, col, mean_name=mean_name, n_name=n_name)
    w = Window.orderBy(F.desc(mean_name), F.asc(by))
    # the ranking window runs over one row per group, and limit keeps only k of them
    top = means.orderBy(F.desc(mean_name), F.asc(by)).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), by, mean_name, n_name)
