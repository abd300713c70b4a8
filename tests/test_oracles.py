"""Each query that has its own SQL statement returns exactly what DuckDB computes over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from tabspark.plans import bank, rain_checks, weather, weather_months

TABLES = ["weather_obs", "bank_contacts", "passengers_train", "passengers_test"]

CASES = [
    (weather.date_span, weather.DATE_SPAN_SQL),
    (weather.month_min_temp, weather.MONTH_MIN_TEMP_SQL),
    (weather.location_count, weather.LOCATION_COUNT_SQL),
    (weather.locations, weather.LOCATIONS_SQL),
    (weather.top_rain_locations, weather.TOP_RAIN_LOCATIONS_SQL),
    (weather.humidity3pm_modes, weather.HUMIDITY3PM_MODES_SQL),
    (weather.min_temp_rain_corr, weather.MIN_TEMP_RAIN_CORR_SQL),
    (weather.rain_class_balance, weather.RAIN_CLASS_BALANCE_SQL),
    (weather.persistence_accuracy, weather.PERSISTENCE_ACCURACY_SQL),
    (weather.persistence_confusion, weather.PERSISTENCE_CONFUSION_SQL),
    (weather.max_temp_r2, weather.MAX_TEMP_R2_SQL),
    (weather.max_temp_within_sd, weather.MAX_TEMP_WITHIN_SD_SQL),
    (weather.humidity_auc, weather.HUMIDITY_AUC_SQL),
    (weather.rainfall_histogram, weather.RAINFALL_HISTOGRAM_SQL),
    (rain_checks.rain_label_audit, rain_checks.RAIN_LABEL_AUDIT_SQL),
    (weather_months.rain_percent_of_normal, weather_months.RAIN_PERCENT_OF_NORMAL_SQL),
    (weather_months.late_delivery_profile, weather_months.LATE_DELIVERY_PROFILE_SQL),
    (bank.table_shape, bank.TABLE_SHAPE_SQL),
    (bank.education_levels, bank.EDUCATION_LEVELS_SQL),
    (bank.y_counts, bank.Y_COUNTS_SQL),
    (bank.class_balance, bank.CLASS_BALANCE_SQL),
    (bank.group_means, bank.GROUP_MEANS_SQL),
    (bank.crosstab_y, bank.CROSSTAB_Y_SQL),
    (bank.row_share_y, bank.ROW_SHARE_Y_SQL),
    (bank.age_histogram, bank.AGE_HISTOGRAM_SQL),
    (bank.duration_auc, bank.DURATION_AUC_SQL),
]


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(8)
        else:
            df[c] = df[c].astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, folder, duck, fn, sql):
    got = fn(spark, folder).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(_norm(got), _norm(want), check_dtype=False, atol=1e-7)
