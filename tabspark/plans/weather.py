"""Weather profile jobs over daily station reports.

Raw deliveries hold copies, late reports and corrections.  Every job here
works on *current reports*: rows whose ``Date`` is a real calendar day
written year-month-day (zero padding optional), one per station and day -
the delivery with the latest ``ingested_at`` - with NaN read as NULL and
``Location`` trimmed of surrounding white space.

The current report is picked by one aggregation keyed on (station, day)
that takes the maximum of (ingested_at, Date, needed columns): partial
aggregation collapses copies before the shuffle, and only the columns a
job uses are read from Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.columns import any_null, nan_to_null, parse_ymd, quoted, trim_ws, yes_no
from tabspark.operators import correlation, distributions, metrics, profile
from tabspark.operators.least_squares import ols_fit
from tabspark.sources.tables import WEATHER_MEASURES, WEATHER_OBS, read_table

WEATHER_COLUMNS = [f.name for f in WEATHER_OBS.fields]
# the five locations whose indicators are correlated with rainfall
CHOSEN_LOCATIONS = ["Port Averlin", "Culvane", "Kelmar", "Ivydale", "Upwell"]


def latest_per_day(raw: DataFrame, columns: Sequence[str] | None = None, keep_date: bool = False) -> DataFrame:
    """One row per (station_id, obs_date): the parseable delivery with the latest ingested_at.

    Returns station_id, obs_date, ingested_at and ``columns`` (default: all
    other weather columns except Date), as delivered (no cleaning); with
    ``keep_date`` also the Date text, which breaks ties of ingested_at.
    """
    keep = [c for c in (columns if columns is not None else WEATHER_COLUMNS)
            if c not in ("station_id", "Date", "ingested_at")]
    parsed = raw.select("station_id", "Date", "ingested_at", *keep, parse_ymd("Date").alias("obs_date")) \
        .where(F.col("obs_date").isNotNull())
    latest = parsed.groupBy("station_id", "obs_date").agg(
        F.max(F.struct("ingested_at", "Date", *keep)).alias("__r"))
    return latest.select("station_id", "obs_date", F.col("__r.ingested_at").alias("ingested_at"),
                         *([F.col("__r.Date").alias("Date")] if keep_date else []),
                         *[F.col(f"__r.{c}").alias(c) for c in keep])


def clean_report_columns(df: DataFrame) -> DataFrame:
    """NaN to NULL in the measures and Location trimmed; other columns unchanged."""
    out = []
    for c in df.columns:
        if c in WEATHER_MEASURES:
            out.append(nan_to_null(c).alias(c))
        elif c == "Location":
            out.append(trim_ws("Location").alias("Location"))
        else:
            out.append(quoted(c))
    return df.select(*out)


def current_reports(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current weather reports (see the module doc), restricted to ``columns`` when given."""
    return clean_report_columns(latest_per_day(raw, columns))


def load_current(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return current_reports(read_table(spark, data_dir, "weather_obs"), columns)


# ------------------------------------------------------------------ profile

def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last observation day among current reports, and how many there are."""
    cur = load_current(spark, data_dir, [])
    return cur.agg(F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
                   F.count(F.lit(1)).alias("n_reports"))


def _month_min_temp(cur: DataFrame) -> DataFrame:
    return profile.group_mean(cur.withColumn("month", F.month("obs_date")), "month", "MinTemp",
                              mean_name="mean_min_temp").select(F.col("month").cast("int"), "mean_min_temp", "n")


def month_min_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minimum temperature per calendar month (months with at least one value)."""
    return _month_min_temp(load_current(spark, data_dir, ["MinTemp"]))


def location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct trimmed locations among current reports."""
    cur = load_current(spark, data_dir, ["Location"])
    return profile.count_distinct(cur, "Location").withColumnRenamed("n_distinct", "n_locations")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trimmed location with its number of current reports."""
    cur = load_current(spark, data_dir, ["Location"])
    return profile.value_counts(cur, "Location", name="n_reports")


def _top_rain(cur: DataFrame) -> DataFrame:
    return profile.top_k_groups(cur, "Location", "Rainfall", k=5, mean_name="mean_rainfall")


def top_rain_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five locations with the highest mean daily rainfall, ranked 1-5."""
    return _top_rain(load_current(spark, data_dir, ["Location", "Rainfall"]))


def humidity3pm_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All afternoon humidity values tied for most frequent, with their count."""
    cur = load_current(spark, data_dir, ["Humidity3pm"])
    return profile.modes(cur, "Humidity3pm", value_name="humidity3pm")


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, max, min and sample deviation of each of the 16 weather measures."""
    cur = load_current(spark, data_dir, WEATHER_MEASURES)
    return profile.column_stats(cur, WEATHER_MEASURES)


def min_temp_rain_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of minimum temperature and rainfall over rows with both."""
    return correlation.pearson_corr(load_current(spark, data_dir, ["MinTemp", "Rainfall"]), "MinTemp", "Rainfall")


def _location_rain_corr(cur: DataFrame) -> DataFrame:
    return correlation.category_corr(cur, "Location", "Rainfall", CHOSEN_LOCATIONS)


def location_rain_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of rainfall and indicators of five chosen locations, over their reports."""
    return _location_rain_corr(load_current(spark, data_dir, ["Location", "Rainfall"]))


def numeric_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the 16 measures, missing values dropped per pair."""
    return correlation.corr_matrix(load_current(spark, data_dir, WEATHER_MEASURES), WEATHER_MEASURES)


def temp_rain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (MinTemp, Rainfall) on a 50 x 50 equal-width grid."""
    return distributions.grid_counts(load_current(spark, data_dir, ["MinTemp", "Rainfall"]), "MinTemp", "Rainfall", bins=50)


def rainfall_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-width histogram of daily rainfall, empty bins included."""
    return distributions.histogram(load_current(spark, data_dir, ["Rainfall"]), "Rainfall", bins=10)


RAINFALL_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def rainfall_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rainfall quantiles (rank error at most one part in ten thousand)."""
    cur = load_current(spark, data_dir, ["Rainfall"])
    qs = cur.agg(F.percentile_approx("Rainfall", RAINFALL_QUANTILES, 10000).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in RAINFALL_QUANTILES]), F.col("i") + 1).alias("q"), "value")


def rain_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of rainy and dry next days."""
    cur = load_current(spark, data_dir, ["RainTomorrow"])
    return profile.class_balance(cur, "RainTomorrow").withColumnRenamed("RainTomorrow", "label")


# ------------------------------------------------------------------ persistence forecast

def _persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = load_current(spark, data_dir, ["RainToday", "RainTomorrow"])
    return cur.select(yes_no("RainTomorrow").alias("label"), yes_no("RainToday").alias("prediction")) \
        .where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def persistence_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of forecasting tomorrow's rain as today's rain."""
    return metrics.accuracy(_persistence(spark, data_dir), "label", "prediction")


def persistence_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the persistence forecast over classes 0 and 1."""
    return metrics.confusion_matrix(_persistence(spark, data_dir), "label", "prediction", classes=[0, 1])


def persistence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with averages, for the persistence forecast."""
    return metrics.classification_report(_persistence(spark, data_dir), "label", "prediction", classes=[0, 1])


def _humidity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = load_current(spark, data_dir, ["Humidity3pm", "RainTomorrow"])
    return cur.select(yes_no("RainTomorrow").alias("label"), F.col("Humidity3pm").alias("score")) \
        .where(F.col("label").isNotNull() & F.col("score").isNotNull())


def humidity_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of afternoon humidity as a score for rain tomorrow."""
    return metrics.roc_curve(_humidity_score(spark, data_dir), "label", "score").drop("point")


def humidity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of afternoon humidity for rain tomorrow."""
    return metrics.roc_auc(_humidity_score(spark, data_dir), "label", "score")


def _max_temp_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = load_current(spark, data_dir, ["MaxTemp", "Temp3pm"])
    return cur.where(F.col("MaxTemp").isNotNull() & F.col("Temp3pm").isNotNull())


def max_temp_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared of the afternoon temperature as a forecast of the day's maximum."""
    return metrics.r2_score(_max_temp_pairs(spark, data_dir), "MaxTemp", "Temp3pm")


def max_temp_within_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many afternoon temperatures lie within one population deviation of the maximum."""
    return metrics.within_tolerance(_max_temp_pairs(spark, data_dir), "MaxTemp", "Temp3pm", 1.0)


# ------------------------------------------------------------------ one results table

def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather profile as one long table (section, item, value, text_value).

    The current reports (only the seven columns the sections use) are
    picked once and checkpointed to the shared folder; every section reads
    that copy, so the shuffle that picks current reports runs once.
    """
    from tabspark.session import checkpoint_root

    checkpoint_root(spark)
    cols = ["Location", "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Pressure3pm", "Humidity3pm"]
    cur = load_current(spark, data_dir, cols).checkpoint()
    s = F.lit(None).cast("string")
    d = F.lit(None).cast("double")

    def rows(df: DataFrame, section: str, item, value, text=None) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         value.cast("double").alias("value"), (text if text is not None else s).alias("text_value"))

    span = cur.agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    parts = [
        rows(span, "date_span", F.lit("first"), d, F.date_format("first", "yyyy-MM-dd")),
        rows(span, "date_span", F.lit("last"), d, F.date_format("last", "yyyy-MM-dd")),
        rows(_month_min_temp(cur), "month_min_temp", F.col("month"), F.col("mean_min_temp")),
        rows(profile.count_distinct(cur, "Location"), "location_count", F.lit("Location"), F.col("n_distinct")),
        rows(_top_rain(cur), "top_rain", F.col("Location"), F.col("mean_rainfall")),
        rows(profile.modes(cur, "Humidity3pm"), "humidity3pm_mode", F.col("Humidity3pm"), F.col("Humidity3pm")),
    ]
    st = cur.agg(F.avg("Evaporation").alias("ev"), F.max("Pressure3pm").alias("pm"), F.min("MinTemp").alias("mn"),
                 F.stddev_samp("MaxTemp").alias("sd"), F.count("MaxTemp").alias("nsd"))
    parts += [
        rows(st, "evaporation_mean", F.lit("Evaporation"), F.col("ev")),
        rows(st, "pressure3pm_max", F.lit("Pressure3pm"), F.col("pm")),
        rows(st, "min_temp_min", F.lit("MinTemp"), F.col("mn")),
        rows(st, "max_temp_sd", F.lit("MaxTemp"), F.when(F.col("nsd") >= 2, F.col("sd"))),
        rows(correlation.pearson_corr(cur, "MinTemp", "Rainfall"), "min_temp_rain_corr", F.lit("MinTemp|Rainfall"), F.col("r")),
        rows(_location_rain_corr(cur), "location_rain_corr", F.concat_ws("|", "var_a", "var_b"), F.col("r")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ oracle SQL (DuckDB)

# current reports as a DuckDB common table expression named cur
CURRENT_REPORTS_SQL = r"""
WITH parsed AS (
  SELECT *,
    TRY_CAST(regexp_extract(Date, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 1) || '-' ||
             lpad(regexp_extract(Date, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 2), 2, '0') || '-' ||
             lpad(regexp_extract(Date, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 3), 2, '0') AS DATE) AS obs_date
  FROM weather_obs
  WHERE regexp_matches(Date, '^(\d{4})-(\d{1,2})-(\d{1,2})$')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, obs_date ORDER BY ingested_at DESC, Date DESC) AS rn
  FROM parsed WHERE obs_date IS NOT NULL
), cur AS (
  SELECT station_id, obs_date, ingested_at,
    regexp_replace(Location, '^\s+|\s+$', '', 'g') AS Location,
    CASE WHEN isnan(MinTemp) THEN NULL ELSE MinTemp END AS MinTemp,
    CASE WHEN isnan(MaxTemp) THEN NULL ELSE MaxTemp END AS MaxTemp,
    CASE WHEN isnan(Rainfall) THEN NULL ELSE Rainfall END AS Rainfall,
    CASE WHEN isnan(Evaporation) THEN NULL ELSE Evaporation END AS Evaporation,
    CASE WHEN isnan(Sunshine) THEN NULL ELSE Sunshine END AS Sunshine,
    CASE WHEN isnan(Humidity3pm) THEN NULL ELSE Humidity3pm END AS Humidity3pm,
    CASE WHEN isnan(Pressure3pm) THEN NULL ELSE Pressure3pm END AS Pressure3pm,
    CASE WHEN isnan(Temp3pm) THEN NULL ELSE Temp3pm END AS Temp3pm,
    RainToday, RainTomorrow
  FROM ranked WHERE rn = 1
)
"""

DATE_SPAN_SQL = CURRENT_REPORTS_SQL + """
SELECT min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::BIGINT AS n_reports FROM cur
"""

MONTH_MIN_TEMP_SQL = CURRENT_REPORTS_SQL + """
SELECT month(obs_date)::INT AS month, avg(MinTemp) AS mean_min_temp, count(MinTemp)::BIGINT AS n
FROM cur WHERE MinTemp IS NOT NULL GROUP BY 1
"""

LOCATION_COUNT_SQL = CURRENT_REPORTS_SQL + """
SELECT count(DISTINCT Location)::BIGINT AS n_locations FROM cur
"""

LOCATIONS_SQL = CURRENT_REPORTS_SQL + """
SELECT Location, count(*)::BIGINT AS n_reports FROM cur GROUP BY 1
"""

TOP_RAIN_LOCATIONS_SQL = CURRENT_REPORTS_SQL + """
SELECT row_number() OVER (ORDER BY mean_rainfall DESC, Location)::INT AS rank, Location, mean_rainfall, n
FROM (SELECT Location, avg(Rainfall) AS mean_rainfall, count(Rainfall)::BIGINT AS n
      FROM cur WHERE Rainfall IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 5
"""

HUMIDITY3PM_MODES_SQL = CURRENT_REPORTS_SQL + """
, c AS (SELECT Humidity3pm AS humidity3pm, count(*)::BIGINT AS n FROM cur WHERE Humidity3pm IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE n = (SELECT max(n) FROM c)
"""

MIN_TEMP_RAIN_CORR_SQL = CURRENT_REPORTS_SQL + """
, p AS (SELECT MinTemp AS x, Rainfall AS y FROM cur WHERE MinTemp IS NOT NULL AND Rainfall IS NOT NULL)
SELECT count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
FROM p
"""

RAIN_CLASS_BALANCE_SQL = CURRENT_REPORTS_SQL + """
SELECT RainTomorrow AS label, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM cur WHERE RainTomorrow IS NOT NULL GROUP BY 1
"""

_PERSISTENCE_SQL = CURRENT_REPORTS_SQL + """
, p AS (SELECT CASE RainTomorrow WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label,
               CASE RainToday WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS prediction FROM cur)
, q AS (SELECT * FROM p WHERE label IS NOT NULL AND prediction IS NOT NULL)
"""

PERSISTENCE_ACCURACY_SQL = _PERSISTENCE_SQL + """
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE label = prediction)::BIGINT AS n_correct,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy FROM q
"""

PERSISTENCE_CONFUSION_SQL = _PERSISTENCE_SQL + """
, g AS (SELECT a.v AS actual, b.v AS predicted FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) b(v))
SELECT g.actual::INT AS actual, g.predicted::INT AS predicted, count(q.label)::BIGINT AS n
FROM g LEFT JOIN q ON q.label = g.actual AND q.prediction = g.predicted GROUP BY 1, 2
"""

MAX_TEMP_R2_SQL = CURRENT_REPORTS_SQL + """
, p AS (SELECT MaxTemp AS y, Temp3pm AS f FROM cur WHERE MaxTemp IS NOT NULL AND Temp3pm IS NOT NULL)
SELECT count(*)::BIGINT AS n,
  CASE WHEN count(*) > 0 AND var_pop(y) > 0 THEN 1 - sum((y - f) * (y - f)) / (var_pop(y) * count(*)) END AS r2 FROM p
"""

MAX_TEMP_WITHIN_SD_SQL = CURRENT_REPORTS_SQL + """
, p AS (SELECT MaxTemp AS y, Temp3pm AS f FROM cur WHERE MaxTemp IS NOT NULL AND Temp3pm IS NOT NULL)
, s AS (SELECT stddev_pop(y) AS sd FROM p)
SELECT count(p.y)::BIGINT AS n, CASE WHEN count(p.y) > 0 THEN any_value(s.sd) END AS sd,
  count(*) FILTER (WHERE abs(p.f - p.y) <= s.sd)::BIGINT AS n_within
FROM s LEFT JOIN p ON TRUE
"""

HUMIDITY_AUC_SQL = CURRENT_REPORTS_SQL + """
, p AS (SELECT Humidity3pm AS s, CASE RainTomorrow WHEN 'Yes' THEN 1 ELSE 0 END AS y
        FROM cur WHERE Humidity3pm IS NOT NULL AND RainTomorrow IS NOT NULL)
, t AS (SELECT s, sum(y)::BIGINT AS pos, sum(1 - y)::BIGINT AS neg FROM p GROUP BY s)
, c AS (SELECT *, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM t)
SELECT sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""

RAINFALL_HISTOGRAM_SQL = CURRENT_REPORTS_SQL + """
, v AS (SELECT Rainfall AS x FROM cur WHERE Rainfall IS NOT NULL)
, r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v)
, b AS (SELECT least(greatest(floor((x - lo) * 10.0 / (hi - lo))::INT + 1, 1), 10) AS bin FROM v, r)
, bins AS (SELECT range::INT AS bin FROM range(1, 11))
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 10.0 AS bin_low,
  CASE WHEN bins.bin = 10 THEN hi ELSE lo + bins.bin * (hi - lo) / 10.0 END AS bin_high,
  (SELECT count(*) FROM b WHERE b.bin = bins.bin)::BIGINT AS n
FROM bins, r
"""


# ------------------------------------------------------------------ rain models

def evaporation_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each other measure adds to a day's evaporation when the rest stay equal, over the complete reports."""
    return ols_fit(load_current(spark, data_dir, WEATHER_MEASURES), "Evaporation", [m for m in WEATHER_MEASURES if m != "Evaporation"])


HANDPICKED = ["Pressure3pm", "Humidity3pm", "RainToday"]


def model_rows(spark: SparkSession, data_dir: str, measures: list[str]) -> DataFrame:
    """Current reports with RainToday/RainTomorrow as 1/0 and no NULL among the features and label."""
    cur = load_current(spark, data_dir, [m for m in measures if m != "RainToday"] + ["RainToday", "RainTomorrow"])
    out = cur.select("station_id", "obs_date", *[F.col(m) for m in measures if m != "RainToday"],
                     yes_no("RainToday").alias("RainToday"), yes_no("RainTomorrow").alias("label"))
    return out.where(~any_null(measures + ["label"]))


def rain_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class multinomial logistic model of tomorrow's rain on all rows: coefficients per class and term."""
    from tabspark.operators.models import logistic_regression

    rows = model_rows(spark, data_dir, HANDPICKED)
    fit = logistic_regression(rows, "label", HANDPICKED, c=1.0, family="multinomial")
    out = []
    for cls in (0, 1):
        for j, term in enumerate(HANDPICKED):
            out.append((cls, term, float(fit.coefficients[cls][j])))
        out.append((cls, "intercept", float(fit.intercepts[cls])))
    return spark.createDataFrame(out, "class int, term string, coef double")


def _report_model(spark: SparkSession, scored: DataFrame, out_dir: str | None, name: str) -> None:
    from tabspark.session import checkpoint_root
    from tabspark.sources.sink import write_run

    out_dir = out_dir or f"{checkpoint_root(spark)}/tabspark-tables"
    write_run(metrics.accuracy(scored, "label", "prediction"), out_dir, f"{name}_accuracy")
    write_run(metrics.confusion_matrix(scored, "label", "prediction", classes=[0, 1]), out_dir, f"{name}_confusion")


def rain_model_handpicked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Penalised two-class multinomial model of tomorrow's rain; held-out predictions (accuracy and confusion written)."""
    from tabspark.operators.models import logistic_regression, score_logistic
    from tabspark.operators.sampling import train_test_split

    rows = model_rows(spark, data_dir, HANDPICKED)
    split = train_test_split(rows, ["station_id", "obs_date"], 0.3, 0).checkpoint()
    fit = logistic_regression(split.where(F.col("side") == "train"), "label", HANDPICKED, c=1.0, family="multinomial")
    scored = score_logistic(fit, split.where(F.col("side") == "test"), ["station_id", "obs_date", "label"]).checkpoint()
    _report_model(spark, scored, out_dir, "weather_rain_handpicked")
    return scored


RFE_FEATURES = WEATHER_MEASURES + ["RainToday"]


def rain_model_rfe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-measure rain model: split, oversample the training side, eliminate to 20 features, refit, score."""
    from tabspark.operators.models import logistic_regression, score_logistic
    from tabspark.operators.sampling import smote, train_test_split
    from tabspark.operators.selection import rfe
    from tabspark.session import checkpoint_root
    from tabspark.sources.sink import write_run

    rows = model_rows(spark, data_dir, RFE_FEATURES).withColumn(
        "row_key", F.concat_ws("|", F.col("station_id").cast("string"), F.col("obs_date").cast("string")))
    split = train_test_split(rows, ["station_id", "obs_date"], 0.3, 0).checkpoint()
    train = split.where(F.col("side") == "train").select(
        "row_key", "label", F.array(*[F.col(c).cast("double") for c in RFE_FEATURES]).alias("features"))
    balanced = smote(train, "row_key", "label", "features", k=5, seed=0).checkpoint()
    wide = balanced.select("label", *[F.col("features")[i].alias(c) for i, c in enumerate(RFE_FEATURES)])
    ranking, kept = rfe(balanced, "label", RFE_FEATURES, n_select=20, family="multinomial", vector="features")
    fit = logistic_regression(wide, "label", kept, c=1.0, family="multinomial")
    scored = score_logistic(fit, split.where(F.col("side") == "test"), ["station_id", "obs_date", "label"]).checkpoint()
    write_run(ranking, out_dir or f"{checkpoint_root(spark)}/tabspark-tables", "weather_rain_rfe_ranking")
    _report_model(spark, scored, out_dir, "weather_rain_rfe")
    return scored


# ------------------------------------------------------------------ ingest

FLAG_COLUMNS = ["RainToday", "RainTomorrow"]
PERCENT_COLUMNS = ["Humidity9am", "Humidity3pm"]
EIGHTHS_COLUMNS = ["Cloud9am", "Cloud3pm"]


def validate_reports(raw: DataFrame) -> DataFrame:
    """Parse the day, clean measures and Location, and give each bad row a ``reason`` (NULL when good)."""
    cleaned = clean_report_columns(raw).withColumn("obs_date", parse_ymd("Date"))
    reasons = [F.when(F.col("obs_date").isNull(), F.lit("Date"))]
    reasons += [F.when(F.col(c).isNotNull() & ~F.col(c).isin("Yes", "No"), F.lit(c)) for c in FLAG_COLUMNS]
    reasons += [F.when((F.col(c) < 0) | (F.col(c) > 100), F.lit(c)) for c in PERCENT_COLUMNS]
    reasons += [F.when((F.col(c) < 0) | (F.col(c) > 8), F.lit(c)) for c in EIGHTHS_COLUMNS]
    return cleaned.withColumn("reason", F.nullif(F.concat_ws("; ", *reasons), F.lit("")))


INGEST_COLUMNS = ["station_id", "obs_date"] + [c for c in WEATHER_COLUMNS if c not in ("station_id", "Date")] + ["deliveries"]


def ingest_reports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current, quarantine): one row per station and day - the latest good delivery - and the bad rows."""
    checked = validate_reports(raw)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).drop("obs_date")
    rest = [c for c in WEATHER_COLUMNS if c not in ("station_id", "Date", "ingested_at")]
    # a missing station is one of its own; the join needs keys that are never null
    keyed = good.withColumn("no_station", F.col("station_id").isNull()).withColumn("station_id", F.coalesce("station_id", F.lit(0)))
    keys = ["no_station", "station_id", "obs_date"]
    latest = keyed.groupBy(keys).agg(F.max(F.struct("ingested_at", "Date", *rest)).alias("__r"))
    # exact copies once: (station, Date text, ingested_at) identifies a delivery; counted without the measures, which are shuffled once
    seen = keyed.select(*keys, "Date", "ingested_at").distinct().groupBy(keys).agg(F.count("*").cast("int").alias("deliveries"))
    current = latest.join(seen.hint("merge"), keys).select("obs_date", "__r.*", "deliveries", F.when(~F.col("no_station"), F.col("station_id")).alias("station_id"))
    return current.select(*INGEST_COLUMNS), bad


def obs_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-report table and the quarantine as new runs; return the table as written."""
    from tabspark.session import checkpoint_root
    from tabspark.sources.sink import write_run

    out_dir = out_dir or f"{checkpoint_root(spark)}/tabspark-tables"
    current, bad = ingest_reports(read_table(spark, data_dir, "weather_obs"))
    write_run(bad, out_dir, "weather_obs_quarantine")
    return spark.read.parquet(write_run(current, out_dir, "weather_obs_current"))
