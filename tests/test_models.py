"""Model fits checked against independent NumPy solutions of the same objective."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.operators import models


def _data(spark, n=400, seed=0, noise_cols=2):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3 + noise_cols)) * np.array([1.0, 5.0, 0.5] + [1.0] * noise_cols)
    z = 0.8 * x[:, 0] - 0.3 * x[:, 1] + 1.5 * x[:, 2] + 0.2
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-z))).astype(int)
    cols = [f"x{i}" for i in range(x.shape[1])]
    rows = [tuple(float(v) for v in r) + (int(t),) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y int")
    return df, x, y, cols


def _newton_numpy(x, y, l2, intercept=True):
    if intercept:
        x = np.hstack([x, np.ones((len(x), 1))])
    pen = np.full(x.shape[1], l2)
    if intercept:
        pen[-1] = 0.0
    b = np.zeros(x.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ b))
        g = x.T @ (mu - y) + pen * b
        h = (x * (mu * (1 - mu))[:, None]).T @ x + np.diag(pen)
        step = np.linalg.solve(h, g)
        b -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, h


def test_penalised_logistic_matches_numpy(spark):
    df, x, y, cols = _data(spark)
    fit = models.logistic_regression(df, "y", cols, c=1.0)
    b, _ = _newton_numpy(x, y, 1.0)
    assert np.allclose(fit.coefficients[0], b[:-1], atol=1e-6)
    assert fit.intercepts[0] == pytest.approx(b[-1], abs=1e-6)


def test_two_class_softmax_is_half_penalty_binary(spark):
    df, x, y, cols = _data(spark, seed=1)
    fit = models.logistic_regression(df, "y", cols, c=1.0, family="multinomial")
    b, _ = _newton_numpy(x, y, 0.5)
    assert np.allclose(fit.coefficients[1] - fit.coefficients[0], b[:-1], atol=1e-6)
    assert np.allclose(fit.coefficients[0], -fit.coefficients[1])


def test_logit_summary_standard_errors(spark):
    df, x, y, cols = _data(spark, seed=2)
    out = {r["feature"]: r for r in models.logit_summary(df, "y", cols).collect()}
    b, h = _newton_numpy(x, y, 0.0, intercept=False)
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    for i, c in enumerate(cols):
        assert out[c]["converged"]
        assert out[c]["coef"] == pytest.approx(b[i], abs=1e-6)
        assert out[c]["std_err"] == pytest.approx(se[i], rel=1e-6)
        assert out[c]["ci_low"] == pytest.approx(b[i] - 1.959964 * se[i], abs=1e-6)


def test_logit_summary_flags_separation_and_rank_deficiency(spark):
    sep = spark.createDataFrame([(float(v), int(v > 0)) for v in range(-5, 6) if v != 0], "x double, y int")
    assert not models.logit_summary(sep, "y", ["x"]).first()["converged"]
    dup = spark.createDataFrame([(float(v), float(v), int(v % 3 == 0)) for v in range(20)], "a double, b double, y int")
    rows = models.logit_summary(dup, "y", ["a", "b"]).collect()
    assert not rows[0]["converged"] and rows[0]["coef"] is None


def test_logit_summary_ignores_units(spark):
    df, x, y, cols = _data(spark, seed=2)
    before = {r["feature"]: r for r in models.logit_summary(df, "y", cols, intercept=True).collect()}
    small = df.withColumn("x2", df.x2 * 1e-3).withColumn("x3", df.x3 * 1e6)
    after = {r["feature"]: r for r in models.logit_summary(small, "y", cols, intercept=True).collect()}
    for c, r in after.items():
        unit = {"x2": 1e3, "x3": 1e-6}.get(c, 1.0)
        assert r["converged"] and abs(before["x2"]["coef"]) > 0.1
        assert r["coef"] == pytest.approx(before[c]["coef"] * unit, rel=1e-7)
        assert r["std_err"] == pytest.approx(before[c]["std_err"] * unit, rel=1e-7)
        assert (r["p_value"], r["aic"]) == pytest.approx((before[c]["p_value"], before[c]["aic"]), rel=1e-6)


def test_logit_summary_flags_a_flag_that_decides(spark):
    # rows with the flag are all positive, the others overlap: its coefficient has no finite best value
    rng = np.random.default_rng(8)
    rows = [(float(v), int(f), int(f or v + rng.logistic() > 0)) for v, f in zip(rng.normal(size=300), rng.integers(0, 2, 300))]
    df = spark.createDataFrame(rows, "x double, flag int, y int")
    assert not models.logit_summary(df, "y", ["x", "flag"], intercept=True).first()["converged"]
    # a steep but overlapping border has one, however large
    v = np.linspace(-1, 1, 401)
    steep = (v > 0).astype(int)
    steep[[199, 201]] = steep[[201, 199]]
    row = models.logit_summary(spark.createDataFrame(list(zip(v.tolist(), steep.tolist())), "x double, y int"), "y", ["x"]).first()
    b, _ = _newton_numpy(v[:, None], steep, 1e-12, intercept=False)
    assert row["converged"] and row["coef"] > 100 and row["coef"] == pytest.approx(b[0], rel=1e-5)


def _softmax_gradient(x, own, w, c):
    """Slope of the summed log-loss plus |w|^2 / (2 c) at class-by-feature coefficients ``w``, whose last column is the intercept."""
    z = x @ w.T
    share = np.exp(z - z.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    return (share - own).T @ x + np.column_stack([w[:, :-1] / c, np.zeros(len(w))]), share


@pytest.mark.parametrize("classes", [(1, 2, 3), (0, 4), (2, 3, 5, 7)])
def test_softmax_is_at_the_optimum(spark, classes):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(500, 3)) * [1.0, 4.0, 0.2]
    y = np.array(classes)[np.argmax(x @ rng.normal(size=(3, len(classes))) + rng.gumbel(size=(500, len(classes))), axis=1)]
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)] + [(None, 1.0, 1.0, 9)], "a double, b double, c double, y int")
    fit = models.softmax_regression(df, "y", ["a", "b", "c"], c=2.0)
    assert fit.classes == list(classes) and fit.converged
    w = np.column_stack([fit.coefficients, fit.intercepts])
    # the objective is convex, so a slope of zero is its only optimum
    slope, share = _softmax_gradient(np.column_stack([x, np.ones(500)]), y[:, None] == np.array(classes), w, 2.0)
    assert np.max(np.abs(slope)) < 1e-5 and abs(fit.intercepts.sum()) < 1e-8
    got = fit.scored(df.where("a is not null")).collect()
    assert [r["prediction"] for r in got] == np.array(classes)[share.argmax(axis=1)].tolist()
    assert np.allclose([r["probability"] for r in got], share.max(axis=1))


def test_least_squares_collinear_predictions(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(size=50)
    rows = [(float(u), float(2 * u), float(3 * u + 1 + e)) for u, e in zip(a, rng.normal(scale=0.1, size=50))]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    fit = models.linear_regression(df, "y", ["a", "b"])
    pred = np.array([r[0] for r in df.select(fit.prediction()).collect()])
    coef = np.polyfit(a, [r[2] for r in rows], 1)
    assert np.allclose(pred, np.polyval(coef, a), atol=1e-8)


def test_network_regressor_learns(spark):
    from tabspark.operators import metrics
    from tabspark.operators.neural import mlp_regressor

    rng = np.random.default_rng(5)
    x = rng.uniform(-2, 2, size=(600, 2))
    y = np.sin(x[:, 0]) * 3 + x[:, 1] ** 2
    df = spark.createDataFrame([(i, float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "k long, a double, b double, y double")
    model = mlp_regressor(df, "y", ["a", "b"], hidden=(16, 16), seed=0, key="k")
    pred = model.predict(df, ["k", "y"])
    assert metrics.r2_score(pred, "y", "prediction").first()["r2"] > 0.8
    lin = models.linear_regression(df, "y", ["a", "b"])
    lin_r2 = metrics.r2_score(df.select("y", lin.prediction().alias("p")), "y", "p").first()["r2"]
    assert metrics.r2_score(pred, "y", "prediction").first()["r2"] > lin_r2


def test_indicators_take_little_room_in_packed_rows(spark):
    from tabspark.operators.newton import fit_models, fit_packed, packed_rows

    names = [f"i{i}" for i in range(40)]
    df = spark.range(0, 4000, 1, 2).select(*[((F.col("id") * 7 + F.xxhash64("id") % 3) % 40 == i).cast("int").alias(n) for i, n in enumerate(names)], (F.xxhash64("id") % 2 == 0).cast("int").alias("y"))
    packed = packed_rows(df, names, "y")
    size = packed.agg(F.sum("n"), F.sum(F.length("block"))).first()
    assert size[0] == 4000 and size[1] < 4000 * 41 * 8 / 10
    assert np.allclose(fit_packed(packed, 40, l2=1.0)[0].beta, fit_models(df, names, "y", l2=1.0)[0].beta)


def test_network_is_the_same_however_its_tasks_are_added_up(spark, monkeypatch):
    from tabspark.operators import neural

    df = spark.range(300).select("id", (F.col("id") % 17).cast("double").alias("x"), (F.col("id") % 17 * 2.0).alias("y"))
    fit = lambda: neural.mlp_regressor(df, "y", ["x"], max_iter=20, key="id", rows_per_task=100).weights
    direct = fit()
    monkeypatch.setattr(neural, "DIRECT_REDUCE_TASKS", 1)
    assert np.allclose(fit(), direct)


def test_large_tables_get_larger_tasks_and_rounds_of_as_many_steps():
    from tabspark.operators import neural

    assert neural._shares(0, 4096, 10) == (1, 10)
    assert neural._shares(20_000, 4096, 10) == (5, 10)
    for n in (160_000, 1_600_000, 10_000_000):
        tasks, epochs = neural._shares(n, 4096, 10)
        assert tasks <= max(24, n // 131_072 + 1) and epochs >= 1
        # rows that one task learns from in a round
        assert epochs * n / tasks <= max(1.1 * 10 * 4096, neural.MOST_ROWS)
