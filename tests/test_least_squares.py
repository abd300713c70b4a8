"""Least squares and analysis of variance against separate NumPy fits; all rows are made up for the tests."""

import math

import numpy as np
import pytest

from tabspark.operators import least_squares
from tabspark.operators.least_squares import anova_terms, ols_fit


def _rss(x, y):
    b, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
    return np.sum((y - x @ b) ** 2), rank


def _t_two_sided(t, dof):
    """Student's t tail by quadrature."""
    x = np.linspace(0, abs(t), 200_001)
    density = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi) * (1 + x**2 / dof) ** (-(dof + 1) / 2)
    return 1 - 2 * np.trapezoid(density, x)


@pytest.mark.parametrize("merged", [64, 2])
def test_nearly_collinear_terms(spark, monkeypatch, merged):
    monkeypatch.setattr(least_squares, "MERGED", merged)
    rng = np.random.default_rng(1)
    n = 400
    a = 1000 + rng.normal(size=n)
    b = a + 1e-5 * rng.normal(size=n)  # sums of squares would lose what sets these apart
    c = rng.normal(size=n)
    y = 3 + 2 * a - b + 0.5 * c + 1e-4 * rng.normal(size=n)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(a, b, c, y)] + [(None, 1.0, 1.0, 1.0)], "a double, b double, c double, y double").repartition(7)
    got = {r["term"]: r for r in ols_fit(df, "y", ["a", "b", "c"]).collect()}
    x = np.column_stack([a - a.mean(), b - a.mean(), c, np.ones(n)])
    q, r = np.linalg.qr(x)
    beta = np.linalg.solve(r, q.T @ y)
    rss = np.sum((y - x @ beta) ** 2)
    se = np.sqrt(np.diag(np.linalg.inv(r) @ np.linalg.inv(r).T) * rss / (n - 4))
    for i, term in enumerate("abc"):
        assert got[term]["coef"] == pytest.approx(beta[i], rel=1e-5)
        assert got[term]["std_err"] == pytest.approx(se[i], rel=1e-5)
        assert got[term]["p_value"] == pytest.approx(_t_two_sided(beta[i] / se[i], n - 4), abs=1e-8)
    assert got["intercept"]["coef"] == pytest.approx(beta[3] - (beta[0] + beta[1]) * a.mean(), rel=1e-4)
    assert got["a"]["n"] == n and got["a"]["rss"] == pytest.approx(rss, rel=1e-6)
    assert got["a"]["r2"] == pytest.approx(1 - rss / np.sum((y - y.mean()) ** 2), rel=1e-9)
    scaled = {r["term"]: r for r in ols_fit(df.withColumn("c", df.c * 1e-6), "y", ["a", "b", "c"]).collect()}
    assert scaled["c"]["coef"] == pytest.approx(got["c"]["coef"] * 1e6, rel=1e-6) and scaled["a"]["coef"] == pytest.approx(got["a"]["coef"], rel=1e-6)


def test_fits_without_an_answer(spark):
    schema = "a double, b double, y double"
    dependent = spark.createDataFrame([(float(i), 2.0 * i + 1, float(i % 3)) for i in range(9)], schema)
    few = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 1.0, 5.0), (4.0, 0.0, 1.0)], schema)
    for df, n in ((dependent, 9), (few, 3), (spark.createDataFrame([], schema), 0)):
        rows = ols_fit(df, "y", ["a", "b"]).collect()
        assert [tuple(r)[1:] for r in rows] == [(None, None, None, None, n, None, None)] * 3
    flat = spark.createDataFrame([(float(i), float(i * i), 0.1) for i in range(9)], schema)
    row = ols_fit(flat, "y", ["a", "b"]).collect()[2]
    assert row["coef"] == pytest.approx(0.1) and row["r2"] is None and row["t"] is None and row["rss"] == 0


def test_type_two_table(spark):
    rng = np.random.default_rng(2)
    n = 300
    g, h = rng.choice(list("xyz"), n), rng.integers(0, 2, n)
    a, b = rng.normal(size=n) + (g == "x"), rng.normal(size=n)
    y = a + 2.0 * (g == "y") + 0.1 * b + rng.normal(size=n)
    rows = [(str(i), int(j), float(k), float(m), 5.0, float(v)) for i, j, k, m, v in zip(g, h, a, b, y)]
    df = spark.createDataFrame(rows + [(None, 1, 1.0, 1.0, 5.0, 1.0)], "g string, h int, a double, b double, same double, y double")
    got = {r["term"]: r for r in anova_terms(df, "y", ["g", "h"], ["a", "b", "same"]).collect()}
    columns = {"g": np.column_stack([g == v for v in "xyz"]), "h": np.column_stack([h == 0, h == 1]), "a": a[:, None], "b": b[:, None], "same": np.full((n, 1), 5.0)}
    design = lambda left_out=None: np.column_stack([np.ones(n), *[c for k, c in columns.items() if k != left_out]]).astype(float)
    rss, rank = _rss(design(), y)
    assert (got["Residual"]["sum_sq"], got["Residual"]["df"], got["Residual"]["F"]) == (pytest.approx(rss), n - rank, None)
    for term in columns:
        more, fewer = _rss(design(term), y)
        assert got[term]["df"] == rank - fewer
        if term == "same":
            assert (got[term]["sum_sq"], got[term]["F"], got[term]["p_value"]) == (0, None, None)
            continue
        f = (more - rss) / (rank - fewer) / (rss / (n - rank))
        assert got[term]["sum_sq"] == pytest.approx(more - rss, rel=1e-8) and got[term]["F"] == pytest.approx(f, rel=1e-8)
        if rank - fewer == 1:
            assert got[term]["p_value"] == pytest.approx(_t_two_sided(math.sqrt(f), n - rank), abs=1e-8)
