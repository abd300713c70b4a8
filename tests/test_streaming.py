"""The streaming jobs give the batch answer, also when stopped and restarted."""

import datetime as dt
import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from tabspark.plans import weather
from tabspark.sources.tables import WEATHER_OBS
from tabspark.streaming import weather as ws


def _report(**kw):
    base = {f.name: None for f in WEATHER_OBS.fields}
    base.update(kw)
    return Row(**base)


def _deliveries():
    t0 = dt.datetime(2016, 3, 1, 9)
    rows = []
    for d in range(1, 8):
        for s, loc in [(1, "Upwell"), (2, " Kelmar ")]:
            rows.append(_report(station_id=s, Date=f"2016-3-{d}", Location=loc, Rainfall=float(d + s),
                                RainToday="Yes" if d % 2 else "No", ingested_at=t0 + dt.timedelta(days=d)))
    # a correction, an exact copy, a very late report and an unparseable date
    rows.append(_report(station_id=1, Date="2016-03-02", Location="Upwell", Rainfall=9.5, RainToday="Yes",
                        ingested_at=t0 + dt.timedelta(days=20)))
    rows.append(rows[0])
    rows.append(_report(station_id=2, Date="2016-2-10", Location="Kelmar", Rainfall=float("nan"), RainToday="No",
                        ingested_at=t0 + dt.timedelta(days=25)))
    rows.append(_report(station_id=2, Date="2016-02-31", Location="Kelmar", ingested_at=t0 + dt.timedelta(days=26)))
    return sorted(rows, key=lambda r: r["ingested_at"])


def _stage(spark, rows, landing, parts):
    size = -(-len(rows) // parts)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], WEATHER_OBS).coalesce(1).write.mode("append").parquet(landing)


def _batch_current(spark, rows):
    return weather.current_reports(spark.createDataFrame(rows, WEATHER_OBS))


def test_upsert_once_and_restarted(spark, scratch):
    rows = _deliveries()
    once, twice = os.path.join(scratch, "once"), os.path.join(scratch, "twice")
    _stage(spark, rows, f"{once}/landing", 4)
    ws.run_upsert(spark, f"{once}/landing", f"{once}/t", f"{once}/ck")
    half = len(rows) // 2
    _stage(spark, rows[:half], f"{twice}/landing", 2)
    ws.run_upsert(spark, f"{twice}/landing", f"{twice}/t", f"{twice}/ck")
    _stage(spark, rows[half:], f"{twice}/landing", 2)
    ws.run_upsert(spark, f"{twice}/landing", f"{twice}/t", f"{twice}/ck")
    ws.run_upsert(spark, f"{twice}/landing", f"{twice}/t", f"{twice}/ck")
    want = sorted(map(str, _batch_current(spark, rows).select(*ws.CURRENT_COLUMNS).collect()))
    assert sorted(map(str, ws.current_table(spark, f"{once}/t").collect())) == want
    assert sorted(map(str, ws.current_table(spark, f"{twice}/t").collect())) == want
    set_aside = spark.read.parquet(f"{once}/t/set_aside/*/*").count()
    assert set_aside == 1


def test_month_totals_once_and_restarted(spark, scratch):
    rows = _deliveries()
    cur = _batch_current(spark, rows)
    want = (cur.groupBy("Location", F.date_format("obs_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reports"), F.round(F.coalesce(F.sum("Rainfall"), F.lit(0.0)), 6).alias("total_rain"),
                 F.count_if(F.col("RainToday") == "Yes").alias("rain_days")))
    want = sorted(map(str, want.collect()))
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    _stage(spark, rows, f"{a}/landing", 3)
    ws.run_month_totals(spark, f"{a}/landing", f"{a}/t", f"{a}/ck")
    assert sorted(map(str, ws.month_totals(spark, f"{a}/t").collect())) == want
    half = len(rows) // 2
    _stage(spark, rows[:half], f"{b}/landing", 2)
    ws.run_month_totals(spark, f"{b}/landing", f"{b}/t", f"{b}/ck")
    _stage(spark, rows[half:], f"{b}/landing", 2)
    ws.run_month_totals(spark, f"{b}/landing", f"{b}/t", f"{b}/ck")
    assert sorted(map(str, ws.month_totals(spark, f"{b}/t").collect())) == want


def test_late_correction_and_second_source_count(spark, scratch):
    """A correction 314 days late, after later batches, and deliveries read under a new checkpoint; rows are made up."""
    day = dt.datetime(2016, 1, 5)
    first = _report(station_id=1, Date="2016-01-05", Location="Upwell", Rainfall=1.0, RainToday="Yes", ingested_at=day)
    later = _report(station_id=1, Date="2017-02-01", Location="Upwell", Rainfall=2.0, RainToday="Yes", ingested_at=dt.datetime(2017, 2, 2))
    fixed = _report(station_id=1, Date="2016-01-05", Location="Upwell", Rainfall=50.0, RainToday="Yes", ingested_at=day + dt.timedelta(days=314))
    other = _report(station_id=2, Date="2016-01-05", Location="Kelmar", Rainfall=3.0, RainToday="Yes", ingested_at=day)
    for row in (first, later, fixed):
        _stage(spark, [row], f"{scratch}/landing", 1)
        ws.run_month_totals(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck")
    _stage(spark, [other], f"{scratch}/other", 1)
    ws.run_month_totals(spark, f"{scratch}/other", f"{scratch}/t", f"{scratch}/ck2")
    got = {(r["Location"], r["month"]): r["total_rain"] for r in ws.month_totals(spark, f"{scratch}/t").collect()}
    assert got == {("Upwell", "2016-01"): 50.0, ("Upwell", "2017-02"): 2.0, ("Kelmar", "2016-01"): 3.0}
