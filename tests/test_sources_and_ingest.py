"""Reading raw CSV, validating deliveries and the replay-safe run folders."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import Row

from tabspark.functions.columns import parse_ymd
from tabspark.plans import weather
from tabspark.sources.csv import read_csv
from tabspark.sources.tables import PASSENGERS, WEATHER_OBS


def test_read_csv_quirks(spark, scratch):
    # made-up passenger rows for the test
    text = ('﻿PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n'
            '1,0,3,"Tarn, Mr. Osk ",male,31.5,0,2,XK 90017,6.125,,S\n'
            '2,1,1,"Velm, Mrs. Ida (""Idda"") Östrel",female,,0,1,ZZ 40404,55.5,F901 F902,C\n'
            '3,1,3,"Brisk, Miss. Una",female,0.83,0,0,""" w""",0.0,,')
    path = os.path.join(scratch, "p.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = {r["PassengerId"]: r for r in read_csv(spark, path, PASSENGERS).collect()}
    assert rows[1]["Name"] == "Tarn, Mr. Osk " and rows[1]["Cabin"] is None and rows[1]["Fare"] == 6.125
    assert rows[2]["Name"] == 'Velm, Mrs. Ida ("Idda") Östrel' and rows[2]["Age"] is None
    assert rows[3]["Age"] == 0.83 and rows[3]["Embarked"] is None and rows[3]["Ticket"] == '" w"'


def _report(**kw):
    base = {f.name: None for f in WEATHER_OBS.fields}
    base.update(kw)
    return Row(**base)


def test_weather_ingest_validates_and_keeps_latest(spark):
    t = dt.datetime(2015, 1, 2, 8)
    rows = [
        _report(station_id=1, Date="2015-1-1", Location=" Upwell\t", Rainfall=1.0, RainToday="Yes", ingested_at=t),
        _report(station_id=1, Date="2015-1-1", Location=" Upwell\t", Rainfall=1.0, RainToday="Yes", ingested_at=t),
        _report(station_id=1, Date="2015-01-01", Location="Upwell", Rainfall=2.0, RainToday="Yes",
                ingested_at=t + dt.timedelta(days=3)),
        _report(station_id=1, Date="2015-02-30", Location="Upwell", ingested_at=t),
        _report(station_id=2, Date="2015-01-01", Location="Kelmar", RainToday="yes", ingested_at=t),
        _report(station_id=2, Date="2015-01-02", Location="Kelmar", Humidity3pm=101.0, ingested_at=t),
        _report(station_id=2, Date="2015-01-03", Location="Kelmar", Cloud9am=-0.0, Sunshine=float("nan"), ingested_at=t),
    ]
    raw = spark.createDataFrame(rows, WEATHER_OBS)
    current, bad = weather.ingest_reports(raw)
    cur = {(r["station_id"], str(r["obs_date"])): r for r in current.collect()}
    assert set(cur) == {(1, "2015-01-01"), (2, "2015-01-03")}
    assert cur[(1, "2015-01-01")]["Rainfall"] == 2.0 and cur[(1, "2015-01-01")]["deliveries"] == 2
    assert cur[(1, "2015-01-01")]["Location"] == "Upwell"
    assert cur[(2, "2015-01-03")]["Sunshine"] is None
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["Date", "Humidity3pm", "RainToday"]


def test_weather_ingest_counts_deliveries_and_shuffles_measures_once(spark):
    """Made-up reports without a station or arrival time, and days written in two ways, beside exact copies."""
    t = dt.datetime(2015, 1, 2, 8)
    rows = [(None, "2015-1-1", 1.0, t), (None, "2015-1-1", 1.0, t), (None, "2015-01-01", 2.0, t), (0, "2015-01-01", 3.0, t),
            (1, "2015-01-01", 4.0, None), (1, "2015-01-01", 5.0, None), (1, "2015-01-01", 6.0, t), (1, "2015-01-02", 7.0, None)]
    raw = spark.createDataFrame([_report(station_id=s, Date=d, Location="Upwell", Rainfall=r, ingested_at=at) for s, d, r, at in rows], WEATHER_OBS)
    current, _ = weather.ingest_reports(raw)
    plan = current._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(moved) > 1 and sum("max#" in columns for columns in moved) == 1 and "Broadcast" not in plan
    got = {(r["station_id"], r["obs_date"].day): (r["Rainfall"], r["deliveries"]) for r in current.collect()}
    assert got == {(None, 1): (1.0, 2), (0, 1): (3.0, 1), (1, 1): (6.0, 2), (1, 2): (7.0, 1)}


def test_days_are_read_only_from_whole_texts(spark):
    texts = {"2015-1-1": dt.date(2015, 1, 1), "2016-02-29": dt.date(2016, 2, 29), "0001-01-01": dt.date(1, 1, 1), "1582-10-10": dt.date(1582, 10, 10),
             "2015-02-29": None, "2015-13-01": None, "2015-0-1": None, "2015-1-1\n": None, " 2015-1-1": None, "2015-1-1 ": None, "2015-1": None,
             "2015-01-001": None, "12015-1-1": None, "2015-1-1T": None, "٢٠١٥-1-1": None, "": None, None: None}
    days = spark.createDataFrame([(x,) for x in texts], "x string").select("x", parse_ymd("x").alias("day"))
    assert {r["x"]: r["day"] for r in days.collect()} == texts


@pytest.mark.parametrize("name", ["passengers_train"])
def test_declared_schema_matches_files(spark, data_root, name):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in PASSENGERS.fields]
