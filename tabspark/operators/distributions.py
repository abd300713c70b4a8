"""Distribution summaries: histograms, 2-D grids, normal fits and density tables.

These are the reductions behind histograms, scatter plots and
parallel-coordinate views: the data stays on the executors and only
bin counts come back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.functions.columns import quoted
from tabspark.operators.ordering import exact_quantiles


def _bin_expr(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of x on [lo, hi]; inner edges go up, the maximum into the last bin."""
    b = F.floor((x - lo) * F.lit(float(bins)) / (hi - lo)).cast("int") + 1
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins))


def _range(df: DataFrame, x: Column, prefix: str) -> DataFrame:
    """One row with the axis range; a constant range is widened by 0.5 each way."""
    r = df.agg(F.min(x).alias("__mn"), F.max(x).alias("__mx"))
    same = F.col("__mn") == F.col("__mx")
    return r.select(
        F.when(same, F.col("__mn") - 0.5).otherwise(F.col("__mn")).cast("double").alias(prefix + "lo"),
        F.when(same, F.col("__mx") + 0.5).otherwise(F.col("__mx")).cast("double").alias(prefix + "hi"),
    )


def histogram(df: DataFrame, col: str | Column, bins: int = 10, keep_empty: bool = True) -> DataFrame:
    """Equal-width histogram of the non-null values: bin, bin_low, bin_high, n."""
    x = (quoted(col) if isinstance(col, str) else col).cast("double")
    vals = df.select(x.alias("__x")).where(F.col("__x").isNotNull())
    rng = _range(vals, F.col("__x"), "")
    # the range is a single row
    binned = vals.crossJoin(F.broadcast(rng)).select(_bin_expr(F.col("__x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = edges.select("bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                         F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"))
    how = "left" if keep_empty else "inner"
    return edges.join(counts, "bin", how).select(
        F.col("bin").cast("int"), "bin_low", "bin_high", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def grid_counts(df: DataFrame, x: str | Column, y: str | Column, bins: int = 50) -> DataFrame:
    """Counts on a bins x bins grid over rows where both values are present (non-empty cells only)."""
    xc = (quoted(x) if isinstance(x, str) else x).cast("double")
    yc = (quoted(y) if isinstance(y, str) else y).cast("double")
    vals = df.select(xc.alias("__x"), yc.alias("__y")).where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    rng = _range(vals, F.col("__x"), "x_").crossJoin(_range(vals, F.col("__y"), "y_"))
    binned = vals.crossJoin(F.broadcast(rng)).select(
        _bin_expr(F.col("__x"), F.col("x_lo"), F.col("x_hi"), bins).alias("x_bin"),
        _bin_expr(F.col("__y"), F.col("y_lo"), F.col("y_hi"), bins).alias("y_bin"))
    counts = binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
    xw = (F.col("x_hi") - F.col("x_lo")) / F.lit(float(bins))
    yw = (F.col("y_hi") - F.col("y_lo")) / F.lit(float(bins))
    return counts.crossJoin(F.broadcast(rng)).select(
        "x_bin", "y_bin",
        (F.col("x_lo") + (F.col("x_bin") - 1) * xw).alias("x_low"),
        F.when(F.col("x_bin") == bins, F.col("x_hi")).otherwise(F.col("x_lo") + F.col("x_bin") * xw).alias("x_high"),
        (F.col("y_lo") + (F.col("y_bin") - 1) * yw).alias("y_low"),
        F.when(F.col("y_bin") == bins, F.col("y_hi")).otherwise(F.col("y_lo") + F.col("y_bin") * yw).alias("y_high"),
        F.col("n").cast("long"))


def fit_normal(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Maximum-likelihood normal of each column: n, mean and population deviation."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(quoted(c)).alias(f"n{i}"), F.avg(quoted(c)).alias(f"m{i}"), F.stddev_pop(quoted(c)).alias(f"s{i}")]
    stack = ", ".join(f"'{c}', n{i}, m{i}, s{i}" for i, c in enumerate(cols))
    return df.agg(*aggs).select(F.expr(f"stack({len(cols)}, {stack}) as (column, n, mean, sd)"))


def auto_bin_count(n: int, q1: float, q3: float, lo: float, hi: float, max_bins: int = 50) -> int:
    """Freedman-Diaconis bin count, at most ``max_bins``; sqrt(n) bins when the IQR is 0."""
    iqr = q3 - q1
    if n <= 0:
        return 1
    if iqr > 0:
        width = 2.0 * iqr / n ** (1.0 / 3.0)
        b = min(max_bins, math.ceil((hi - lo) / width))
    else:
        b = math.ceil(math.sqrt(n))
    return max(1, int(b))


def density_vs_normal(df: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Density histogram of ``col`` beside the fitted normal density at each bin centre."""
    vals = df.select(quoted(col).cast("double").alias("__x")).where(F.col("__x").isNotNull())
    n, (q1, q3) = exact_quantiles(vals, "__x", [0.25, 0.75])
    lo, hi, mean, sd = vals.agg(F.min("__x"), F.max("__x"), F.avg("__x"), F.stddev_pop("__x")).first()
    bins = auto_bin_count(n, q1 or 0.0, q3 or 0.0, lo or 0.0, hi or 0.0, max_bins) if n else 1
    hist = histogram(vals, "__x", bins=bins, keep_empty=True)
    width = F.col("bin_high") - F.col("bin_low")
    centre = (F.col("bin_low") + F.col("bin_high")) / 2.0
    normal = F.lit(None).cast("double") if not sd else (
        F.exp(-0.5 * F.pow((centre - F.lit(mean)) / F.lit(sd), 2)) / F.lit(sd * math.sqrt(2.0 * math.pi)))
    out = hist.select(F.lit(col).alias("column"), "bin", "bin_low", "bin_high", "n",
                      (F.col("n") / (F.lit(float(n)) * width)).alias("density"), normal.alias("normal_density"))
    return out


def class_profiles(df: DataFrame, label: str, scaled: Sequence[str], raw: Sequence[str] = ()) -> DataFrame:
    """Per class and feature: min, mean and max of min-max scaled values (``raw`` ones unscaled), and n."""
    from tabspark.operators.prepare import min_max_scale

    feats = list(scaled) + list(raw)
    scaled_df = min_max_scale(df, scaled)
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in feats)
    long = scaled_df.select(quoted(label), F.expr(f"stack({len(feats)}, {stack}) as (feature, value)"))
    return long.groupBy(quoted(label), "feature").agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.count(F.lit(1)).alias("n"))
