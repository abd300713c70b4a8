"""Checks of the rain labels and of the rain forecast over the years, on current weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.columns import any_null, yes_no
from tabspark.operators.align import align_columns
from tabspark.operators.metrics import roc_auc_by_group
from tabspark.operators.models import logistic_fit, logistic_regression, penalty
from tabspark.operators.newton import Model, fit_models
from tabspark.plans.weather import CURRENT_REPORTS_SQL, HANDPICKED, load_current, model_rows


def rain_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's rain as the day before labelled it and as the day itself observed it, for every day that either knows.

    The day before is the previous calendar day, so a gap in a station's reports leaves one side unknown.
    """
    reports = load_current(spark, data_dir, ["RainToday", "RainTomorrow"])
    labelled = reports.where(F.col("RainTomorrow").isNotNull()).select("station_id", F.date_add("obs_date", 1).alias("obs_date"), F.col("RainTomorrow").alias("labelled"))
    observed = reports.where(F.col("RainToday").isNotNull()).select("station_id", "obs_date", F.col("RainToday").alias("observed"))
    status = F.when(F.col("observed").isNull(), "only_labelled").when(F.col("labelled").isNull(), "only_observed") \
        .when(F.col("labelled") == F.col("observed"), "agree").otherwise("differ")
    return align_columns(labelled, observed, ["station_id", "obs_date"]).withColumn("status", status)


RAIN_LABEL_AUDIT_SQL = CURRENT_REPORTS_SQL + """
, labelled AS (SELECT station_id, obs_date + 1 AS obs_date, RainTomorrow AS labelled FROM cur WHERE RainTomorrow IS NOT NULL)
, observed AS (SELECT station_id, obs_date, RainToday AS observed FROM cur WHERE RainToday IS NOT NULL)
SELECT station_id, obs_date::DATE AS obs_date, labelled, observed,
  CASE WHEN observed IS NULL THEN 'only_labelled' WHEN labelled IS NULL THEN 'only_observed'
       WHEN labelled = observed THEN 'agree' ELSE 'differ' END AS status
FROM labelled FULL JOIN observed USING (station_id, obs_date)
"""


def backtest(rows: DataFrame, features: list[str], label: str, persistence: str, year: str = "year") -> DataFrame:
    """Score each year but the first by a two-class multinomial logistic model of all earlier years.

    ``rows`` has no NULL in these columns; ``label`` and ``persistence``, the
    forecast to compare with, are 0 or 1.  The models of all years are fitted in
    the same passes.  Gives ``n_train``, ``n_test``, ``accuracy``, ``auc`` and
    ``persistence_accuracy``; accuracy and auc are NULL where the earlier years
    lack a class, and auc also where the year itself does.
    """
    spark = rows.sparkSession
    data = rows.select(year, label, persistence, *[f for f in features if f != persistence]).cache()
    try:
        # a row per year
        counts = sorted(map(tuple, data.groupBy(year).agg(F.count("*"), F.sum(label)).collect()))
        before, positive, trained, models = 0, 0, [], []
        for y, n, n_positive in counts:
            if before:
                trained.append((y, before))
                if 0 < positive < before:
                    models.append(y)
            before, positive = before + n, positive + n_positive
        results = fit_models(data, features, label, [Model(before=y) for y in models], l2=penalty(1.0, "multinomial"), period=year) if models else []
        chance = F.lit(None).cast("double")
        for y, result in zip(models, results):
            chance = F.when(F.col(year) == y, logistic_fit(result, features, "multinomial").probability()).otherwise(chance)
        scored = data.select(year, label, persistence, chance.alias("probability")).checkpoint()
    finally:
        data.unpersist()
    hit = (F.col("probability") >= 0.5).cast("int") == F.col(label)
    measures = scored.groupBy(year).agg(F.count("*").alias("n_test"), F.avg(hit.cast("int")).alias("accuracy"),
                                        F.avg((F.col(persistence) == F.col(label)).cast("int")).alias("persistence_accuracy"))
    auc = roc_auc_by_group(scored, year, label, "probability").select(year, "auc")
    known = spark.createDataFrame(trained, f"{year} int, n_train long")
    return known.join(measures, year).join(auc, year, "left").select(year, "n_train", "n_test", "accuracy", "auc", "persistence_accuracy")


def rain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the forecast of tomorrow's rain year by year, beside that of the same weather as today."""
    rows = model_rows(spark, data_dir, HANDPICKED).withColumn("year", F.year("obs_date"))
    return backtest(rows, HANDPICKED, "label", "RainToday")


def rain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of rain on the day after each current report that doesn't tell it yet.

    The model learns from all reports that do.  Reports without one of the features get no forecast.
    """
    fit = logistic_regression(model_rows(spark, data_dir, HANDPICKED), "label", HANDPICKED, c=1.0, family="multinomial")
    reports = load_current(spark, data_dir, [*HANDPICKED, "RainTomorrow"]).where(F.col("RainTomorrow").isNull())
    known = reports.withColumn("RainToday", yes_no("RainToday")).where(~any_null(HANDPICKED))
    return known.select("station_id", "obs_date", fit.probability().alias("probability"))
