"""Monthly views of the weather feed by location: rainfall against its normal, and how deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.functions.columns import nan_to_null, parse_ymd, trim_ws
from tabspark.plans.weather import CURRENT_REPORTS_SQL, WEATHER_COLUMNS, load_current
from tabspark.sources.tables import WEATHER_MEASURES, read_table

LATE_DAYS = 3
OBSERVED = WEATHER_COLUMNS[WEATHER_COLUMNS.index("MinTemp") : WEATHER_COLUMNS.index("RainTomorrow") + 1]


def rain_percent_of_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's mean rainfall per month as a percentage of its mean for that calendar month over all years.

    NULL where the normal is 0.  Days without a rainfall value don't count.
    """
    rain = load_current(spark, data_dir, ["Location", "Rainfall"]).where(F.col("Rainfall").isNotNull())
    months = rain.groupBy("Location", F.date_format("obs_date", "yyyy-MM").alias("month")).agg(F.count("*").alias("n"), F.sum("Rainfall").alias("total"))
    # at most a row per year in each window
    every_year = Window.partitionBy("Location", F.substr("month", F.lit(6)))
    normal = months.withColumn("mean_rainfall", F.col("total") / F.col("n")).withColumn("normal_rainfall", F.sum("total").over(every_year) / F.sum("n").over(every_year))
    share = F.when(F.col("normal_rainfall") != 0, 100 * F.col("mean_rainfall") / F.col("normal_rainfall"))
    return normal.select("Location", "month", "n", "mean_rainfall", "normal_rainfall", share.alias("percent_of_normal"))


RAIN_PERCENT_OF_NORMAL_SQL = CURRENT_REPORTS_SQL + """
, rain AS (SELECT Location, strftime(obs_date, '%Y-%m') AS month, Rainfall FROM cur WHERE Rainfall IS NOT NULL)
, normal AS (SELECT Location, month[6:] AS of_year, avg(Rainfall) AS normal_rainfall FROM rain GROUP BY ALL)
SELECT Location, month, count(*) AS n, avg(Rainfall) AS mean_rainfall, normal_rainfall,
  CASE WHEN normal_rainfall <> 0 THEN 100 * avg(Rainfall) / normal_rainfall END AS percent_of_normal
FROM rain JOIN normal USING (Location) WHERE month[6:] = of_year GROUP BY Location, month, normal_rainfall
"""


def late_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reports first delivered three or more days late, and of those later corrected, per location and month.

    All deliveries of a station and day are one report.  It counts as corrected
    if any two of them differ in an observed value, NULL and NaN being equal.
    """
    raw = read_table(spark, data_dir, "weather_obs").withColumn("obs_date", parse_ymd("Date")).where("obs_date IS NOT NULL")
    values = F.struct(*[(nan_to_null(c) if c in WEATHER_MEASURES else F.col(c)).alias(c) for c in OBSERVED])
    reports = raw.groupBy("station_id", "obs_date").agg(
        # of the latest deliveries the first location in code-point order
        F.min(F.struct((-F.unix_micros(F.col("ingested_at").cast("timestamp"))).alias("age"), "Location")).alias("latest"),
        (F.datediff(F.min("ingested_at"), "obs_date") >= LATE_DAYS).cast("int").alias("late"),
        (F.min(values) != F.max(values)).cast("int").alias("corrected"))
    return reports.groupBy(trim_ws("latest.Location").alias("Location"), F.date_format("obs_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_reports"), F.avg("late").alias("late_share"), F.avg("corrected").alias("corrected_share"))


LATE_DELIVERY_PROFILE_SQL = CURRENT_REPORTS_SQL + f"""
, report AS (
  SELECT station_id, obs_date, regexp_replace(first(Location ORDER BY ingested_at DESC, Location), '^\\s+|\\s+$', '', 'g') AS Location,
    date_diff('day', obs_date, min(ingested_at)::DATE) >= {LATE_DAYS} AS late,
    count(DISTINCT replace(row({", ".join(OBSERVED)})::VARCHAR, 'nan', 'NULL')) > 1 AS corrected
  FROM parsed WHERE obs_date IS NOT NULL GROUP BY station_id, obs_date)
SELECT Location, strftime(obs_date, '%Y-%m') AS month, count(*) AS n_reports, avg(late::INT) AS late_share, avg(corrected::INT) AS corrected_share
FROM report GROUP BY ALL
"""
