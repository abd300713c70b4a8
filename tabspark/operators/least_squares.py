"""Least squares on several terms, from one scan and without sums of squares.

Each task reduces its rows to the triangular factor of a QR decomposition, and
factors are stacked and reduced again until one is left.  It answers every
question about the fit, with or without some of the columns, as all rows would,
and keeps the digits that nearly collinear columns need and cross-products lose.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions.columns import any_null, quoted
from tabspark.functions.tails import f_sf
from tabspark.session import ship_package

MERGED = 64  # so many tasks merge the factors of all others, and the driver those of these
DEPENDENT = 1e-11  # singular values below this share of a column's size count as none
NOTHING = 1e-12  # residuals below this share of the values are rounding


def triangle(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray]:
    """Number of rows, and R of the QR decomposition of the columns of ``df``, which hold numbers without NULL."""
    ship_package(df.sparkSession)
    width = len(columns)

    def reduce(blocks: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        n, r = 0, np.zeros((0, width))
        for count, block in blocks:
            n, r = n + count, np.linalg.qr(np.vstack([r, block]), mode="r")
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([r.ravel()], pa.list_(pa.float64()))], ["n", "r"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce((b.num_rows, np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns])) for b in batches if b.num_rows)

    def of_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce((n.as_py(), r.values.to_numpy().reshape(-1, width)) for b in batches for n, r in zip(*b.columns))

    data = df.select(*[quoted(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    schema = "n long, r array<double>"
    factors = data.mapInArrow(of_rows, schema).repartition(MERGED).mapInArrow(of_factors, schema)
    found = [(r["n"], np.reshape(r["r"], (-1, width))) for r in factors.collect()]
    return sum(n for n, _ in found), np.linalg.qr(np.vstack([np.zeros((1, width)), *[r for _, r in found]]), mode="r")


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, int, float, np.ndarray]:
    """Coefficients, rank, residual sum of squares, and the unscaled covariance of the coefficients."""
    size = np.linalg.norm(x, axis=0)
    size[size == 0] = 1.0
    u, s, vt = np.linalg.svd(x / size, full_matrices=False)
    kept = s > DEPENDENT
    inverse = (vt[kept].T / s[kept])
    beta = inverse @ (u[:, kept].T @ y)
    rss = float(np.sum((y - (x / size) @ beta) ** 2))
    if rss <= NOTHING**2 * float(y @ y):
        rss = 0.0
    return beta / size, int(kept.sum()), rss, (inverse @ inverse.T) / np.outer(size, size)


def ols_fit(df: DataFrame, y: str, terms: Sequence[str]) -> DataFrame:
    """Least squares of ``y`` on several numeric terms and an intercept, over the rows without NULL among them.

    One row per term and one for ``intercept``: coef, std_err, t, p_value
    (two-sided), and on every row n, rss and r2 (NULL if ``y`` is constant).  All
    but n are NULL when there are no more rows than coefficients or the
    coefficients aren't unique, and so is a quotient by 0.
    """
    terms = list(terms)
    names = [*terms, "intercept"]
    # the intercept leads, so that the other columns are measured from their means
    rows = df.where(~any_null([*terms, y])).select(F.lit(1.0).alias("__one"), *[quoted(c).alias(f"__x{i}") for i, c in enumerate([*terms, y])])
    n, r = triangle(rows, rows.columns)
    x, target = r[1:, 1:-1], r[1:, -1]
    spark, schema = df.sparkSession, "term string, coef double, std_err double, n long, rss double, r2 double"
    beta, rank, rss, cov = _fit(x, target) if len(r) > 1 else (None, -1, 0.0, None)
    if n <= len(names) or rank < len(terms):
        made = spark.createDataFrame([(t, None, None, n, None, None) for t in names], schema)
    else:
        # back from deviations to the columns themselves
        means, own = r[0, 1:-1] / r[0, 0], r[0, -1] / r[0, 0]
        total = float(target @ target)
        if total <= NOTHING**2 * n * own**2:
            total = rss = 0.0
        spread = rss / (n - len(names))
        coef = [*beta.tolist(), float(own - means @ beta)]
        variance = [*np.diag(cov).tolist(), 1.0 / n + float(means @ cov @ means)]
        r2 = 1.0 - rss / total if total > 0 else None
        made = spark.createDataFrame([(t, b, float(np.sqrt(spread * v)), n, rss, r2) for t, b, v in zip(names, coef, variance)], schema)
    t = F.col("coef") / F.nullif("std_err", F.lit(0.0))
    p_value = F.when(t.isNotNull(), f_sf(t * t, F.lit(1.0), F.lit(float(max(n - len(names), 1)))))
    return made.select("term", "coef", "std_err", t.alias("t"), p_value.alias("p_value"), "n", "rss", "r2")


def anova_terms(df: DataFrame, y: str, factors: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """Type II analysis of variance of ``y`` on several terms without interactions, over the rows without NULL.

    Each level of a factor has its own effect; a number has a slope.  One row per
    term: sum_sq, by how much the residual sum of squares rises without it; df,
    by how much the number of independent coefficients falls; F and p_value, NULL
    where a divisor is 0.  A row ``Residual`` gives those of the whole fit.
    """
    used = df.where(~any_null([*factors, *numbers, y]))
    # a row per level
    levels = used.agg(*[F.sort_array(F.collect_set(quoted(f))).alias(f"l{i}") for i, f in enumerate(factors)]).first() if factors else []
    columns = [F.lit(1.0)]
    owner: list[str | None] = [None]
    for f, found in zip(factors, levels):
        columns += [(quoted(f) == F.lit(v)).cast("double") for v in found[1:]]
        owner += [f] * len(found[1:])
    columns += [quoted(c) for c in [*numbers, y]]
    owner += numbers
    n, r = triangle(used.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)]), [f"c{i}" for i in range(len(columns))])
    x, target = r[:, :-1], r[:, -1]
    _, rank, rss, _ = _fit(x, target)
    rows = []
    for term in [*factors, *numbers]:
        _, fewer, more, _ = _fit(x[:, [o != term for o in owner]], target)
        df_term = rank - fewer
        rows.append((term, max(more - rss, 0.0) if df_term else 0.0, float(df_term)))
    out = df.sparkSession.createDataFrame([*rows, ("Residual", rss, float(n - rank))], "term string, sum_sq double, df double")
    is_term = F.col("term") != "Residual"
    within = rss / (n - rank) if n > rank else 0.0
    ratio = F.when(is_term & (F.col("df") > 0) & F.lit(within > 0), F.col("sum_sq") / F.col("df") / F.lit(within or 1.0))
    return out.withColumn("F", ratio).withColumn("p_value", F.when(F.col("F").isNotNull(), f_sf(F.col("F"), F.col("df"), F.lit(float(max(n - rank, 1))))))
