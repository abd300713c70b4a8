"""Small tables with answers worked out from the textbook formulas."""

import math

import pytest
from pyspark.sql import functions as F

from tabspark.operators import distributions, inference, metrics, profile


def _rows_from_counts(counts):
    rows = []
    for level, (n0, n1) in counts.items():
        rows += [(level, 0)] * n0 + [(level, 1)] * n1
    return rows


CHI = {
    "Sex": ({"female": (9, 22), "male": (48, 12)}, 22.687746, 1, 1.9058e-06, 4, 1.4617e-04),
    "Class": ({"1": (5, 16), "2": (11, 7), "3": (41, 11)}, 19.383543, 2, 6.1790e-05, 6, 0.0035626),
    "Port": ({"C": (6, 13), "Q": (3, 1), "S": (48, 19)}, 10.476157, 2, 0.0053105, 6, 0.10598),
}


@pytest.mark.parametrize("factor", list(CHI))
def test_chi_square(spark, factor):
    counts, stat, dof, p, dfm, pm = CHI[factor]
    rows = _rows_from_counts(counts)
    if factor == "Port":
        rows.append((None, 1))  # a missing port is left out
    df = spark.createDataFrame(rows, "f string, y int")
    r = inference.chi_square(df, ["f"], "y").first()
    assert r["statistic"] == pytest.approx(stat, rel=1e-6)
    assert r["df"] == dof and r["df_margins"] == dfm
    assert r["p_value"] == pytest.approx(p, rel=1e-3)
    assert r["p_value_margins"] == pytest.approx(pm, rel=1e-3)


def test_chi_square_single_level_is_null(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1)], "f string, y int")
    r = inference.chi_square(df, ["f"], "y").first()
    assert r["statistic"] is None and r["p_value"] is None and r["df"] == 0


GROUPS = [(1, v) for v in (10, 12, 14, 16)] + [(2, v) for v in (5, 6, 7, 10)] + [(3, v) for v in (4, 5, 6, 9)]


@pytest.fixture()
def groups(spark):
    return spark.createDataFrame([(g, float(v)) for g, v in GROUPS], "g int, y double")


def test_stats_and_modes(groups):
    st = profile.column_stats(groups, ["y"]).first()
    assert st["mean"] == pytest.approx(8.666667, abs=1e-6)
    assert st["sd"] == pytest.approx(3.845501, abs=1e-6)
    nf = distributions.fit_normal(groups, ["y"]).first()
    assert nf["sd"] == pytest.approx(3.681787, abs=1e-6)
    modes = sorted(r["y"] for r in profile.modes(groups, "y").collect())
    assert modes == [5.0, 6.0, 10.0]


def test_ols_and_anova(groups):
    line = inference.ols_line(groups, "y", "g").first()
    assert line["intercept"] == pytest.approx(15.666667, abs=1e-6)
    assert line["slope"] == pytest.approx(-3.5, abs=1e-9)
    num = {r["term"]: r for r in inference.anova_one_way(groups, "y", "g", categorical=False).collect()}
    assert num["g"]["sum_sq"] == pytest.approx(98.0)
    assert num["Residual"]["sum_sq"] == pytest.approx(64.666667, abs=1e-6)
    assert num["g"]["F"] == pytest.approx(15.154639, abs=1e-6)
    assert num["g"]["p_value"] == pytest.approx(0.002995, abs=1e-6)
    fac = {r["term"]: r for r in inference.anova_one_way(groups, "y", "g", categorical=True).collect()}
    assert fac["g"]["sum_sq"] == pytest.approx(114.666667, abs=1e-6)
    assert fac["Residual"]["sum_sq"] == pytest.approx(48.0)
    assert (fac["g"]["df"], fac["Residual"]["df"]) == (2.0, 9.0)
    assert fac["g"]["F"] == pytest.approx(10.75)
    assert fac["g"]["p_value"] == pytest.approx(0.004119, abs=1e-6)


def test_tukey(groups):
    rows = {(r["group1"], r["group2"]): r for r in inference.tukey_hsd(groups, "y", "g").collect()}
    expect = {(1, 2): (-6, -10.5593, -1.4407, 0.0128, True), (1, 3): (-7, -11.5593, -2.4407, 0.0052, True),
              (2, 3): (-1, -5.5593, 3.5593, 0.8171, False)}
    for pair, (d, lo, hi, p, rej) in expect.items():
        r = rows[pair]
        assert r["meandiff"] == pytest.approx(d)
        assert r["lower"] == pytest.approx(lo, abs=1e-4)
        assert r["upper"] == pytest.approx(hi, abs=1e-4)
        assert r["p_adj"] == pytest.approx(p, abs=1e-4)
        assert r["reject"] == rej


def test_constant_histogram_widened(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    h = distributions.histogram(df, "x", bins=10).orderBy("bin").collect()
    assert h[0]["bin_low"] == 1.5 and h[-1]["bin_high"] == 2.5 and sum(r["n"] for r in h) == 2


LABELS = [1, 1, 0, 1, 0, 1, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.1]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame(list(zip(LABELS, SCORES)), "y int, s double")
    return df.withColumn("p", (F.col("s") >= 0.5).cast("int"))


def test_confusion_accuracy_auc(scored):
    cm = {(r["actual"], r["predicted"]): r["n"] for r in metrics.confusion_matrix(scored, "y", "p", [0, 1]).collect()}
    assert cm == {(0, 0): 2, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    assert metrics.accuracy(scored, "y", "p").first()["accuracy"] == pytest.approx(0.625)
    assert metrics.roc_auc(scored, "y", "s").first()["auc"] == pytest.approx(0.78125)
    assert metrics.roc_auc(scored, "y", "p").first()["auc"] == pytest.approx(0.625)


def test_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "y int, p int")
    rep = {r["class"]: r for r in metrics.classification_report(df, "y", "p", [0, 1]).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["recall"] == 0.0 and rep["1"]["f1"] == 0.0
    assert rep["micro_avg"]["f1"] == pytest.approx(2 / 3)
    assert rep["weighted_avg"]["support"] == 3


def test_r2_and_tolerance(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (None, 1.0)], "y double, p double")
    r2 = metrics.r2_score(df, "y", "p").first()
    assert r2["n"] == 3 and r2["r2"] == pytest.approx(1 - 1.25 / 2.0)
    t = metrics.within_tolerance(df, "y", "p").first()
    assert t["sd"] == pytest.approx(math.sqrt(2 / 3)) and t["n_within"] == 2
