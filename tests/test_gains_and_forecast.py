"""Gains by tenths of a ranking, and forecasts for days that no report tells yet; all rows are made up for the tests."""

import os

import numpy as np
import pytest

from tabspark.operators.metrics import gains
from tabspark.plans import bank, rain_checks, weather


@pytest.mark.parametrize("n", [3, 10, 37])
def test_gains_equal_a_sorted_list(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, int(rng.random() < 0.4) if i else 1, float(rng.integers(5)) / 4) for i in range(n)]
    got = {r["decile"]: r for r in gains(spark.createDataFrame(rows, "id long, y int, p double").repartition(3), "y", "p", "id").collect()}
    ranked = [y for _, y, _ in sorted(rows, key=lambda r: (-r[2], r[0]))]
    places = {}
    for place, y in enumerate(ranked, 1):
        places.setdefault(-(-10 * place // n), []).append(y)
    assert sorted(got) == sorted(places)
    seen = 0
    for decile, ys in sorted(places.items()):
        seen += sum(ys)
        r = got[decile]
        assert (r["n"], r["n_subscribed"]) == (len(ys), sum(ys))
        assert np.allclose([r["rate"], r["lift"], r["captured"]], [np.mean(ys), np.mean(ys) / np.mean(ranked), seen / sum(ranked)])


def test_gains_without_a_subscriber_or_row(spark):
    df = spark.createDataFrame([(1, 0, 0.5), (2, 0, 0.5)], "id long, y int, p double")
    assert [(r["decile"], r["lift"], r["captured"]) for r in gains(df, "y", "p", "id").orderBy("decile").collect()] == [(5, None, None), (10, None, None)]
    assert gains(df.limit(0), "y", "p", "id").count() == 0


def test_call_gains_cover_the_test_side(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = bank.call_gains(spark, folder).orderBy("decile").collect()
    assert sum(r["n"] for r in rows) == bank.split_contacts(spark, folder).where("side = 'test'").count()
    assert rows[-1]["captured"] == 1 and rows[0]["lift"] > 1


def test_forecast_scores_open_days_by_the_saved_coefficients(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    coef = {(r["class"], r["term"]): r["coef"] for r in weather.rain_softmax(spark, folder).collect()}
    reports = weather.load_current(spark, folder, [*weather.HANDPICKED, "RainTomorrow"])
    open_days = reports.where("RainTomorrow IS NULL AND Pressure3pm IS NOT NULL AND Humidity3pm IS NOT NULL AND RainToday IS NOT NULL").collect()
    want = {}
    for r in open_days:
        x = {"Pressure3pm": r["Pressure3pm"], "Humidity3pm": r["Humidity3pm"], "RainToday": r["RainToday"] == "Yes", "intercept": 1}
        want[r["station_id"], r["obs_date"]] = 1 / (1 + np.exp(sum((coef[0, t] - coef[1, t]) * v for t, v in x.items())))
    got = {(r["station_id"], r["obs_date"]): r["probability"] for r in rain_checks.rain_forecast(spark, folder).collect()}
    assert want and got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
