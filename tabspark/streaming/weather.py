"""Keeping current weather reports and monthly rainfall up to date from a delivery stream.

Deliveries arrive as Parquet files in a landing folder and are read with
Structured Streaming's file source in arrival order.  Both jobs are
restartable: progress lives in the checkpoint folder, and each micro-batch
is written to a replay-safe batch log (see ``batch_log``).

* ``run_upsert`` keeps the current report per station and day.  Each
  batch appends its newest version of every key it touched to a change log;
  the current table is the latest version per key over that log
  (merge on read).  Reports whose Date does not parse are set aside.
* ``run_month_totals`` keeps the same kind of log with only the columns that
  rainfall totals need; ``month_totals`` adds up the latest versions.  A
  correction counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions.columns import parse_ymd
from tabspark.plans.weather import WEATHER_COLUMNS, clean_report_columns, latest_per_day
from tabspark.sources.tables import WEATHER_OBS
from tabspark.streaming.batch_log import query_id, read_log, write_batch

CHANGE_COLUMNS = ["station_id", "obs_date"] + [c for c in WEATHER_COLUMNS if c not in ("station_id",)]
CURRENT_COLUMNS = ["station_id", "obs_date"] + [c for c in WEATHER_COLUMNS if c not in ("station_id", "Date")]


def delivery_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WEATHER_OBS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _change_schema() -> T.StructType:
    fields = {f.name: f for f in WEATHER_OBS.fields}
    return T.StructType([T.StructField("station_id", T.LongType()), T.StructField("obs_date", T.DateType())]
                        + [fields[c] for c in CHANGE_COLUMNS[2:]])


def run_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
               files_per_batch: int | None = 1) -> None:
    """Process every delivery available now, then stop (restartable from ``checkpoint_dir``)."""

    def batch(df: DataFrame, batch_id: int) -> None:
        query = query_id(spark, checkpoint_dir)
        parsed = df.withColumn("obs_date", parse_ymd("Date"))
        write_batch(parsed.where(F.col("obs_date").isNull()).drop("obs_date"), f"{table_dir}/set_aside", query, batch_id)
        latest = latest_per_day(df, keep_date=True)
        changes = clean_report_columns(latest)
        write_batch(changes.select(*CHANGE_COLUMNS), f"{table_dir}/changes", query, batch_id)

    q = (delivery_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current report per station and day: the latest delivery over the change log."""
    log = read_log(spark, f"{table_dir}/changes", _change_schema())
    rest = [c for c in CURRENT_COLUMNS if c not in ("station_id", "obs_date", "ingested_at")]
    latest = log.groupBy("station_id", "obs_date").agg(F.max(F.struct("ingested_at", "Date", *rest)).alias("__r"))
    return latest.select("station_id", "obs_date", *[F.col(f"__r.{c}").alias(c) for c in CURRENT_COLUMNS[2:]])


# ------------------------------------------------------------------ monthly totals

RAIN_COLUMNS = ["Location", "Rainfall", "RainToday"]
RAIN_SCHEMA = "station_id long, obs_date date, Date string, ingested_at timestamp_ntz, Location string, Rainfall double, RainToday string"


def run_month_totals(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = 1) -> None:
    """Log what every delivery available now says about rainfall, then stop."""

    def batch(df: DataFrame, batch_id: int) -> None:
        latest = df.groupBy("station_id", "obs_date").agg(F.max(F.struct("ingested_at", "Date", *RAIN_COLUMNS)).alias("r"))
        write_batch(latest.select("station_id", "obs_date", "r.*"), f"{table_dir}/rain", query_id(spark, checkpoint_dir), batch_id)

    src = delivery_stream(spark, landing_dir, files_per_batch)
    cleaned = clean_report_columns(src.select("station_id", "Date", "ingested_at", *RAIN_COLUMNS))
    parsed = cleaned.withColumn("obs_date", parse_ymd("Date")).where(F.col("obs_date").isNotNull())
    q = (parsed.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def month_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reports, rainfall and rainy days per location and month, over the latest report of each station and day."""
    schema = T.StructType([WEATHER_OBS[f.name] if f.name == "ingested_at" else f for f in T.StructType.fromDDL(RAIN_SCHEMA)])
    log = read_log(spark, f"{table_dir}/rain", schema)
    latest = log.groupBy("station_id", "obs_date").agg(F.max(F.struct("ingested_at", "Date", *RAIN_COLUMNS)).alias("r")).select("obs_date", "r.*")
    return latest.groupBy("Location", F.date_format("obs_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_reports"), F.round(F.coalesce(F.sum("Rainfall"), F.lit(0.0)), 6).alias("total_rain"),
        F.count_if(F.col("RainToday") == "Yes").alias("rain_days"))
