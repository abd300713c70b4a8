"""Rain labels against observations, and forecasts scored on later years; all reports are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.operators.align import align_columns
from tabspark.plans import rain_checks
from tabspark.sources.tables import WEATHER_OBS


def _reports(spark, folder, rows):
    """Write a report table of (station, Date, RainToday, RainTomorrow, delivery hour)."""
    blank = dict.fromkeys(WEATHER_OBS.fieldNames())
    made = [blank | {"station_id": s, "Date": d, "Location": "X", "RainToday": a, "RainTomorrow": b, "ingested_at": dt.datetime(2020, 1, 1, h)}
            for s, d, a, b, h in rows]
    spark.createDataFrame([tuple(r.values()) for r in made], WEATHER_OBS).write.parquet(f"{folder}/weather_obs.parquet")


def test_label_audit(spark, scratch):
    _reports(spark, scratch, [
        (1, "2012-2-28", "No", "Yes", 1), (1, "2012-02-29", "Yes", "No", 1), (1, "2012-3-1", "Yes", None, 1),  # a leap day
        (1, "2012-12-31", None, "No", 1), (1, "2013-01-01", "No", "Yes", 1),  # a year's end; then a day without a report
        (1, "2013-01-03", "Yes", "Yes", 1), (1, "2013-01-03", "No", None, 2),  # the later delivery counts
        (2, "2012-02-29", None, None, 1), (2, "2012-02-30", "Yes", "Yes", 1),
    ])
    got = sorted(tuple(r) for r in rain_checks.rain_label_audit(spark, scratch).collect())
    day = dt.date
    assert got == [
        (1, day(2012, 2, 28), None, "No", "only_observed"), (1, day(2012, 2, 29), "Yes", "Yes", "agree"), (1, day(2012, 3, 1), "No", "Yes", "differ"),
        (1, day(2013, 1, 1), "No", "No", "agree"), (1, day(2013, 1, 2), "Yes", None, "only_labelled"), (1, day(2013, 1, 3), None, "No", "only_observed"),
    ]


def test_align_keeps_rows_of_one_side(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, x string")
    right = spark.createDataFrame([(2, 5.0), (3, None), (None, 7.0)], "k int, y double")
    got = sorted(map(tuple, align_columns(left, right, ["k"]).collect()), key=str)
    assert got == sorted([(1, "a", None), (2, "b", 5.0), (3, None, None), (None, "c", None), (None, None, 7.0)], key=str)
    with pytest.raises(ValueError):
        align_columns(left, left, ["k"])


def _auc(y, s):
    p, n = s[y == 1], s[y == 0]
    return (np.sum(p[:, None] > n) + 0.5 * np.sum(p[:, None] == n)) / (len(p) * len(n)) if len(p) and len(n) else None


def test_backtest_fits_earlier_years_only(spark):
    rng = np.random.default_rng(6)
    n = 900
    year = rng.choice([2010, 2011, 2013, 2014], n)
    x, flag = rng.normal(size=n).round(1), rng.integers(0, 2, n)
    y = (x + flag - 0.5 + rng.logistic(size=n) > 0).astype(int)
    y[year == 2010] = 1  # the first year lacks a class
    rows = list(zip(year.tolist(), x.tolist(), flag.tolist(), y.tolist()))
    got = {r["year"]: r for r in rain_checks.backtest(spark.createDataFrame(rows, "year int, x double, flag int, label int"), ["x", "flag"], "label", "flag").collect()}
    assert sorted(got) == [2011, 2013, 2014]
    features = np.column_stack([x, flag, np.ones(n)])
    for t in got:
        train, test = year < t, year == t
        assert (got[t]["n_train"], got[t]["n_test"]) == (train.sum(), test.sum())
        assert got[t]["persistence_accuracy"] == pytest.approx(np.mean(flag[test] == y[test]))
        if t == 2011:
            assert got[t]["accuracy"] is None and got[t]["auc"] is None
            continue
        b, pen = np.zeros(3), np.array([0.5, 0.5, 0.0])
        for _ in range(30):
            mu = 1 / (1 + np.exp(-features[train] @ b))
            b -= np.linalg.solve((features[train] * (mu * (1 - mu))[:, None]).T @ features[train] + np.diag(pen), features[train].T @ (mu - y[train]) + pen * b)
        z = features[test] @ b
        assert got[t]["accuracy"] == pytest.approx(np.mean((z >= 0) == y[test]))
        assert got[t]["auc"] == pytest.approx(_auc(y[test], z.round(9)))
