"""Correlations with missing values and constant columns, against NumPy."""

import numpy as np
import pytest

from tabspark.operators.correlation import corr_matrix, pearson_corr


def test_matrix_matches_numpy_and_constants_have_none(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    x[:, 1] += x[:, 0]
    rows = [(float(a), None if i % 7 == 0 else float(b), float(c), 0.1) for i, (a, b, c) in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, c double, same double").repartition(3)
    got = {(r["var_a"], r["var_b"]): r["r"] for r in corr_matrix(df, ["a", "b", "c", "same"]).collect()}
    there = [i for i in range(200) if i % 7]
    assert got["a", "b"] == pytest.approx(np.corrcoef(x[there, 0], x[there, 1])[0, 1])
    assert got["a", "c"] == pytest.approx(np.corrcoef(x[:, 0], x[:, 2])[0, 1])
    assert got["a", "same"] is None and got["same", "same"] is None
    assert pearson_corr(df, "a", "same").first()["r"] is None
    assert pearson_corr(df, "a", "b").first()["r"] == pytest.approx(got["a", "b"])
