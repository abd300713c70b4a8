"""Pearson correlations that drop missing values pair by pair.

All pairs are reduced in one aggregation with Spark's ``regr_*`` moments,
which skip a row when either side is NULL and use numerically stable
updates.  A constant column or fewer than two rows gives NULL instead of
an error or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.functions.columns import quoted
from tabspark.session import ship_package


def _r(sxy: Column, sxx: Column, syy: Column, varies: Column) -> Column:
    """``varies`` comes from the values' ranges: rounded sums of squares can be just above zero for a constant."""
    ok = varies & (sxx > 0) & (syy > 0)
    r = sxy / F.sqrt(sxx * syy)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_corr(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n`` rows where both are present and their correlation ``r``."""
    a, b = quoted(x).cast("double"), quoted(y).cast("double")
    stats = df.agg(F.regr_count(b, a).alias("n"), F.regr_sxy(b, a).alias("sxy"),
                   F.regr_sxx(b, a).alias("sxx"), F.regr_syy(b, a).alias("syy"),
                   *[f(F.when(other.isNotNull(), v)).alias(name) for v, other, name, f in
                     ((a, b, "lo_a", F.min), (a, b, "hi_a", F.max), (b, a, "lo_b", F.min), (b, a, "hi_b", F.max))])
    varies = F.coalesce((F.col("lo_a") < F.col("hi_a")) & (F.col("lo_b") < F.col("hi_b")), F.lit(False))
    return stats.select(F.col("n").cast("long").alias("n"), _r(F.col("sxy"), F.col("sxx"), F.col("syy"), varies).alias("r"))


def _moment_cells(names: list[str]):
    """Per-partition pairwise moments of the centred columns, one row per (a, b) cell."""
    import numpy as np
    import pandas as pd

    k = len(names)

    def run(batches):
        acc = None
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf[names].to_numpy(dtype="float64")
            present = ~np.isnan(x)
            z = np.where(present, x, 0.0)
            m = present.astype("float64")
            block = np.stack([m.T @ m, z.T @ m, (z * z).T @ m, z.T @ z])
            acc = block if acc is None else acc + block
            for b in range(k):  # range of each column over the rows where b is present
                both = present & present[:, [b]]
                low[:, b] = np.minimum(low[:, b], np.where(both, x, np.inf).min(0, initial=np.inf))
                high[:, b] = np.maximum(high[:, b], np.where(both, x, -np.inf).max(0, initial=-np.inf))
        if acc is not None:
            a, b = np.divmod(np.arange(k * k), k)
            yield pd.DataFrame({"a": a, "b": b, "n": acc[0].ravel(), "s": acc[1].ravel(),
                                "ss": acc[2].ravel(), "sab": acc[3].ravel(), "low": low.ravel(), "high": high.ravel()})

    return run


def corr_matrix(df: DataFrame, cols: Sequence[str], exprs: dict[str, Column] | None = None) -> DataFrame:
    """Long-form matrix: one row per ordered pair (diagonal included) with ``n`` and ``r``.

    A first aggregation finds each variable's mean; values are centred on it
    so that sums of products stay accurate.  Each task then reduces its rows
    to k x k matrices of pairwise counts, sums and cross-products (matrix
    products over Arrow batches), and a grouped sum over the k*k cells
    combines the tasks: only k*k small rows per task are shuffled, however
    many rows there are.  ``exprs`` may give an expression per variable name.
    """
    cols = list(cols)
    exprs = exprs or {}
    val = {c: (exprs[c] if c in exprs else quoted(c)).cast("double") for c in cols}
    means = df.agg(*[F.avg(val[c]).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    safe = [f"v{i}" for i in range(len(cols))]
    centred = df.select(*[(val[c] - F.lit(means[f"m{i}"] if means[f"m{i}"] is not None else 0.0)).alias(safe[i])
                          for i, c in enumerate(cols)])
    ship_package(df.sparkSession)
    cells = centred.mapInPandas(_moment_cells(safe), "a int, b int, n double, s double, ss double, sab double, low double, high double") \
        .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"), F.sum("sab").alias("sab"),
                                F.min("low").alias("low"), F.max("high").alias("high"))
    spark = df.sparkSession
    k = len(cols)
    names = spark.createDataFrame([(i, j, cols[i], cols[j]) for i in range(k) for j in range(i, k)],
                                  "a int, b int, var_a string, var_b string")
    # ab holds the moments of a over rows where b is present; ba the moments of b
    ab = cells.select("a", "b", "n", F.col("s").alias("sx"), F.col("ss").alias("sxx"), F.col("sab").alias("sxy"),
                      (F.col("low") < F.col("high")).alias("varies_a"))
    ba = cells.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("s").alias("sy"), F.col("ss").alias("syy"),
                      (F.col("low") < F.col("high")).alias("varies_b"))
    # one row per pair of variables: a size fixed by the column list
    st = F.broadcast(names).join(ab, ["a", "b"], "left").join(ba, ["a", "b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0.0))
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.greatest(F.col("sxx") - F.col("sx") * F.col("sx") / n, F.lit(0.0))
    cyy = F.greatest(F.col("syy") - F.col("sy") * F.col("sy") / n, F.lit(0.0))
    half = st.select("var_a", "var_b", n.cast("long").alias("n"), _r(cxy, cxx, cyy, F.coalesce(F.col("varies_a") & F.col("varies_b"), F.lit(False))).alias("r"))
    mirror = half.where(F.col("var_a") != F.col("var_b")).select(
        F.col("var_b").alias("var_a"), F.col("var_a").alias("var_b"), "n", "r")
    return half.unionByName(mirror)


def category_corr(df: DataFrame, cat: str, value: str, levels: Sequence[str], cat_expr: Column | None = None) -> DataFrame:
    """Correlation matrix of ``value`` and a 0/1 indicator per chosen level, over rows of those levels."""
    c = cat_expr if cat_expr is not None else quoted(cat)
    kept = df.where(c.isin(list(levels)))
    exprs = {lv: (c == F.lit(lv)).cast("double") for lv in levels}
    exprs[value] = quoted(value)
    return corr_matrix(kept, [value, *levels], exprs)
