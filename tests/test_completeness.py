"""Column profiles against pandas and a table worked out by hand."""

import datetime as dt
import math
import os

import pandas as pd
import pytest

from tabspark.operators.completeness import profile_columns
from tabspark.plans.tables import column_profile


def test_small_table(spark):
    schema = "`a.b` double, name string, day date, n int, empty string"
    rows = [(0.0, "x", dt.date(2020, 1, 1), 1, None), (-0.0, "X", dt.date(2020, 1, 1), None, None), (math.nan, "x ", None, 3, None), (2.5, "x", None, 3, None)]
    got = {r["column_name"]: tuple(r)[1:] for r in profile_columns(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "a.b": ("number", 4, 1, 0, 2, pytest.approx(2.5 / 3), 0.0, 2.5), "name": ("text", 4, 0, 0, 3, None, None, None), "day": ("time", 4, 2, 0, 1, None, None, None),
        "n": ("number", 4, 1, 0, 2, pytest.approx(7 / 3), 1.0, 3.0), "empty": ("text", 4, 4, 1, 0, None, None, None)}
    only = {r["column_name"]: r["n_only_gap"] for r in profile_columns(spark.createDataFrame(rows, schema).drop("empty")).collect()}
    assert only == {"a.b": 0, "name": 0, "day": 1, "n": 1}
    none = profile_columns(spark.createDataFrame([], schema)).collect()
    assert [tuple(r)[2:] for r in none] == [(0, 0, 0, 0, None, None, None)] * 5


def test_raw_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r["table_name"], r["column_name"]): r for r in column_profile(spark, folder).collect()}
    for table in ("weather_obs", "bank_contacts", "passengers_train", "passengers_test"):
        df = pd.read_parquet(f"{folder}/{table}.parquet")
        gaps = df.isna()
        assert {c for t, c in got if t == table} == set(df.columns)
        for c in df:
            r = got[table, c]
            assert (r["n_rows"], r["n_null"], r["n_only_gap"], r["n_distinct"]) == (len(df), gaps[c].sum(), (gaps[c] & (gaps.sum(axis=1) == 1)).sum(), df[c].nunique())
            if r["kind"] == "number":
                assert (r["mean"], r["min"], r["max"]) == pytest.approx((df[c].mean(), df[c].min(), df[c].max()))
