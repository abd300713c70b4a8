"""Term-deposit campaign jobs: cleaning, profiling, encoding and the response model.

*Clean contacts* are bank_contacts with exact repeated rows counted once,
every row holding a NULL dropped, and the three basic education levels
merged into ``Basic``.  The ingest job additionally quarantines rows whose
text levels are not in the declared lists.  The encoded table replaces each
categorical column by 0/1 indicators (one per level present, sorted).
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.columns import any_null, merge_categories, quoted
from tabspark.operators import distributions, metrics, prepare, profile
from tabspark.operators.sampling import train_test_split
from tabspark.session import checkpoint_root, scratch_path
from tabspark.sources.sink import latest_run, write_run
from tabspark.sources.tables import BANK_CONTACTS, read_table

BANK_COLUMNS = [f.name for f in BANK_CONTACTS.fields]

# the declared level lists of the categorical campaign columns
LEVELS = {
    "job": ["admin", "blue-collar", "entrepreneur", "housemaid", "management", "retired",
            "self-employed", "services", "student", "technician", "unemployed", "unknown"],
    "marital": ["divorced", "married", "single", "unknown"],
    "education": ["basic.4y", "basic.6y", "basic.9y", "high.school", "illiterate",
                  "professional.course", "university.degree", "unknown"],
    "credit_default": ["no", "yes", "unknown"],
    "housing": ["no", "yes", "unknown"],
    "loan": ["no", "yes", "unknown"],
    "contact": ["cellular", "telephone"],
    "month": ["mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
    "day_of_week": ["mon", "tue", "wed", "thu", "fri"],
    "poutcome": ["failure", "nonexistent", "success"],
}
CATEGORICAL = list(LEVELS)
# the basic education levels folded into one
BASIC_LEVELS = ["basic.4y", "basic.6y", "basic.9y"]
NUMERIC = ["age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
           "cons_conf_idx", "euribor3m", "nr_employed", "y"]


def merge_education(df: DataFrame) -> DataFrame:
    return df.withColumn("education", merge_categories("education", BASIC_LEVELS, "Basic"))


def clean_contacts(raw: DataFrame, merge: bool = True) -> DataFrame:
    """Exact repeats once, rows with any NULL dropped, basic education levels merged."""
    out = raw.distinct().where(~any_null(BANK_COLUMNS))
    return merge_education(out) if merge else out


def load_clean(spark: SparkSession, data_dir: str, merge: bool = True) -> DataFrame:
    return clean_contacts(read_table(spark, data_dir, "bank_contacts"), merge)


def validate(raw: DataFrame) -> DataFrame:
    """Exact repeats once; ``reason`` says why a row is rejected (NULL when it is good)."""
    reasons = [F.when(quoted(c).isNull(), F.lit(f"null {c}")) for c in BANK_COLUMNS]
    reasons += [F.when(~quoted(c).isin(lv), F.lit(f"unlisted {c}")) for c, lv in LEVELS.items()]
    return raw.distinct().withColumn("reason", F.concat_ws("; ", *reasons)) \
        .withColumn("reason", F.nullif(F.col("reason"), F.lit("")))


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): the model-ready contact table and the rejected rows with a reason."""
    checked = validate(raw)
    good = merge_education(checked.where(F.col("reason").isNull()).drop("reason"))
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def contacts_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean contact table and its quarantine as new runs; return the clean table as written."""
    out_dir = out_dir or f"{checkpoint_root(spark)}/tabspark-tables"
    good, bad = ingest(read_table(spark, data_dir, "bank_contacts"))
    write_run(bad, out_dir, "bank_contacts_quarantine")
    path = write_run(good, out_dir, "bank_contacts_clean")
    return spark.read.parquet(path)


# ------------------------------------------------------------------ profile

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the campaign table as stored and after cleaning."""
    raw = read_table(spark, data_dir, "bank_contacts")
    clean = clean_contacts(raw, merge=False)
    ncol = F.lit(len(raw.columns)).cast("int")
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("raw").alias("stage"), "n_rows", ncol.alias("n_columns")) \
        .unionByName(clean.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("clean").alias("stage"), "n_rows", ncol.alias("n_columns")))


def education_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education levels and counts before and after merging the basic levels."""
    before = load_clean(spark, data_dir, merge=False).groupBy("education").agg(F.count(F.lit(1)).alias("n"))
    after = before.withColumn("education", merge_categories("education", BASIC_LEVELS, "Basic")) \
        .groupBy("education").agg(F.sum("n").alias("n"))
    return before.select(F.lit("before").alias("stage"), "education", "n") \
        .unionByName(after.select(F.lit("after").alias("stage"), "education", F.col("n").cast("long")))


def y_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions and non-subscriptions, ranked most frequent first."""
    out = profile.value_counts(load_clean(spark, data_dir), "y", rank=True)
    return out.select("y", "n", F.col("rank").cast("int"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share (percent) of contacts that subscribed and that did not."""
    return profile.class_balance(load_clean(spark, data_dir), "y", share_scale=100.0, share_name="pct")


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric column per job, marital status and education level."""
    clean = load_clean(spark, data_dir)
    parts = [profile.group_mean_all(clean, by, NUMERIC) for by in ["job", "marital", "education"]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _factor_long(clean: DataFrame, factors: list[str]) -> DataFrame:
    stack = ", ".join(f"'{f}', `{f}`" for f in factors)
    return clean.select(F.expr(f"stack({len(factors)}, {stack}) as (factor, level)"), "y")


def _factor_counts(clean: DataFrame, factors: list[str]) -> DataFrame:
    """Counts per (factor, level, y) over every present level and y in {0, 1}, zeros included."""
    long = _factor_long(clean, factors)
    counts = long.groupBy("factor", "level", "y").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.select("factor", "level").distinct()
    ys = clean.sparkSession.createDataFrame([(0,), (1,)], "y int").coalesce(1)
    # levels x {0, 1}: bounded by the number of categories
    grid = levels.crossJoin(F.broadcast(ys))
    return grid.join(counts, ["factor", "level", "y"], "left").select(
        "factor", "level", "y", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def crosstab_y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each categorical column's levels against subscription, zeros included."""
    return _factor_counts(load_clean(spark, data_dir), ["job", "marital", "education", "day_of_week", "month", "poutcome"])


def row_share_y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers and non-subscribers within each marital status and education level."""
    from pyspark.sql import Window

    cells = _factor_counts(load_clean(spark, data_dir), ["marital", "education"])
    # partitioned by level over the small cell table
    w = Window.partitionBy("factor", "level")
    total = F.sum("n").over(w)
    return cells.withColumn("share", F.when(total > 0, F.col("n") / total).otherwise(F.lit(0.0)))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-width histogram of client age, empty bins included."""
    return distributions.histogram(load_clean(spark, data_dir), "age", bins=10)


def duration_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well call duration alone ranks subscribers above non-subscribers (AUC)."""
    return metrics.roc_auc(load_clean(spark, data_dir), "y", "duration")


# ------------------------------------------------------------------ encoding and split

def encode(clean: DataFrame, levels: dict[str, list] | None = None) -> tuple[DataFrame, list[str]]:
    """One-hot encoded contacts and the feature list (all columns but contact_id and y, in order)."""
    enc, _ = prepare.one_hot(clean, CATEGORICAL, levels=levels)
    features = [c for c in enc.columns if c not in ("contact_id", "y")]
    return enc, features


def load_encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Contacts as ingested (levels checked), one-hot encoded.

    The clean contacts are stored once, still unencoded and so small: the jobs
    read them many times, and each time would look for repeated rows again.
    """
    good, _ = ingest(read_table(spark, data_dir, "bank_contacts"))
    path = scratch_path(spark, "clean-contacts")
    good.write.parquet(path)
    return encode(spark.read.schema(good.schema).parquet(path))


def one_hot_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded contact table: numeric columns, then one indicator per categorical level."""
    return load_encoded(spark, data_dir)[0]


def split_contacts(spark: SparkSession, data_dir: str, seed: int = 0, test_size: float = 0.3) -> DataFrame:
    """Seeded 70/30 split of the encoded contacts: contact_id and side."""
    enc, _ = load_encoded(spark, data_dir)
    return train_test_split(enc.select("contact_id"), "contact_id", test_size, seed).select("contact_id", "side")


# ------------------------------------------------------------------ oracle SQL (DuckDB)

CLEAN_CONTACTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_contacts),
clean AS (
  SELECT * REPLACE (CASE WHEN education IN ('basic.4y', 'basic.6y', 'basic.9y') THEN 'Basic' ELSE education END AS education)
  FROM d WHERE COLUMNS(*) IS NOT NULL
)
"""

TABLE_SHAPE_SQL = """
SELECT 'raw' AS stage, count(*)::BIGINT AS n_rows, 22 AS n_columns FROM bank_contacts
UNION ALL
SELECT 'clean', count(*)::BIGINT, 22 FROM (SELECT DISTINCT * FROM bank_contacts) WHERE COLUMNS(*) IS NOT NULL
"""

EDUCATION_LEVELS_SQL = CLEAN_CONTACTS_SQL.replace(
    "SELECT * REPLACE (CASE WHEN education IN ('basic.4y', 'basic.6y', 'basic.9y') THEN 'Basic' ELSE education END AS education)",
    "SELECT *") + """
SELECT 'before' AS stage, education, count(*)::BIGINT AS n FROM clean GROUP BY 2
UNION ALL
SELECT 'after', CASE WHEN education IN ('basic.4y', 'basic.6y', 'basic.9y') THEN 'Basic' ELSE education END, count(*)::BIGINT
FROM clean GROUP BY 2
"""

Y_COUNTS_SQL = CLEAN_CONTACTS_SQL + """
SELECT y, count(*)::BIGINT AS n, row_number() OVER (ORDER BY count(*) DESC, y)::INT AS rank FROM clean GROUP BY y
"""

CLASS_BALANCE_SQL = CLEAN_CONTACTS_SQL + """
SELECT y, count(*)::BIGINT AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM clean GROUP BY y
"""

GROUP_MEANS_SQL = CLEAN_CONTACTS_SQL + """
, long AS (
  SELECT by_column, level, u."column", u.value FROM (
    SELECT 'job' AS by_column, job AS level, * FROM clean UNION ALL
    SELECT 'marital', marital, * FROM clean UNION ALL
    SELECT 'education', education, * FROM clean)
  UNPIVOT (value FOR "column" IN (age, duration, campaign, pdays, previous, emp_var_rate, cons_price_idx,
                                cons_conf_idx, euribor3m, nr_employed, y)) AS u
)
SELECT by_column, level, "column", avg(value) AS mean, count(*)::BIGINT AS n FROM long GROUP BY 1, 2, 3
"""

CROSSTAB_Y_SQL = CLEAN_CONTACTS_SQL + """
, long AS (
  SELECT 'job' AS factor, job AS level, y FROM clean UNION ALL
  SELECT 'marital', marital, y FROM clean UNION ALL
  SELECT 'education', education, y FROM clean UNION ALL
  SELECT 'day_of_week', day_of_week, y FROM clean UNION ALL
  SELECT 'month', month, y FROM clean UNION ALL
  SELECT 'poutcome', poutcome, y FROM clean
), grid AS (SELECT DISTINCT factor, level, v.y FROM long, (VALUES (0), (1)) v(y))
SELECT g.factor, g.level, g.y::INT AS y, count(l.y)::BIGINT AS n
FROM grid g LEFT JOIN long l ON l.factor = g.factor AND l.level = g.level AND l.y = g.y
GROUP BY 1, 2, 3
"""

ROW_SHARE_Y_SQL = CLEAN_CONTACTS_SQL + """
, long AS (
  SELECT 'marital' AS factor, marital AS level, y FROM clean UNION ALL
  SELECT 'education', education, y FROM clean
), grid AS (SELECT DISTINCT factor, level, v.y FROM long, (VALUES (0), (1)) v(y))
, cells AS (
  SELECT g.factor, g.level, g.y::INT AS y, count(l.y)::BIGINT AS n
  FROM grid g LEFT JOIN long l ON l.factor = g.factor AND l.level = g.level AND l.y = g.y GROUP BY 1, 2, 3)
SELECT *, n / sum(n) OVER (PARTITION BY factor, level) AS share FROM cells
"""

AGE_HISTOGRAM_SQL = CLEAN_CONTACTS_SQL + """
, r AS (SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END::DOUBLE AS lo,
               CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END::DOUBLE AS hi FROM clean)
, b AS (SELECT least(greatest(floor((age - lo) * 10.0 / (hi - lo))::INT + 1, 1), 10) AS bin FROM clean, r)
, bins AS (SELECT range::INT AS bin FROM range(1, 11))
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 10.0 AS bin_low,
  CASE WHEN bins.bin = 10 THEN hi ELSE lo + bins.bin * (hi - lo) / 10.0 END AS bin_high,
  (SELECT count(*) FROM b WHERE b.bin = bins.bin)::BIGINT AS n
FROM bins, r
"""

DURATION_AUC_SQL = CLEAN_CONTACTS_SQL + """
, t AS (SELECT duration::DOUBLE AS s, sum(y)::BIGINT AS pos, sum(1 - y)::BIGINT AS neg FROM clean GROUP BY 1)
, c AS (SELECT *, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM t)
SELECT sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""


# ------------------------------------------------------------------ models

# the twenty features of the hand-picked logit
LOGIT_FEATURES = [
    "euribor3m", "job_blue-collar", "job_housemaid", "marital_unknown", "education_illiterate",
    "credit_default_no", "credit_default_unknown", "contact_cellular", "contact_telephone",
    "month_apr", "month_aug", "month_dec", "month_jul", "month_jun", "month_mar", "month_may",
    "month_nov", "month_oct", "poutcome_failure", "poutcome_success",
]
P_CUT = 0.05


def _split_encoded(spark: SparkSession, data_dir: str, seed: int = 0) -> tuple[DataFrame, list[str]]:
    enc, feats = load_encoded(spark, data_dir)
    return train_test_split(enc, "contact_id", 0.3, seed), feats


def _as_array(df: DataFrame, features: list[str]) -> DataFrame:
    types = dict(df.dtypes)
    # features of one type are widened as an array, which is much faster than one by one
    runs = [F.array(*map(quoted, run)).cast("array<double>") for _, run in groupby(features, types.get)]
    return df.select("contact_id", "y", F.concat(*runs).alias("features"))


def smote_train(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """The oversampled training side: real rows plus synthetic minority rows (features as an array)."""
    from tabspark.operators.sampling import smote

    split, feats = _split_encoded(spark, data_dir)
    train = _as_array(split.where(F.col("side") == "train"), feats)
    return smote(train, "contact_id", "y", "features", k=5, seed=0, exact=exact)


def smote_train_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE with exact 5 nearest same-class neighbours."""
    return smote_train(spark, data_dir, exact=True)


def smote_train_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE with neighbours from a vector's own cell and the few nearest ones."""
    return smote_train(spark, data_dir, exact=False)


def _unpack(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select("contact_id", "is_synthetic", "y",
                     *[F.col("features")[i].alias(f) for i, f in enumerate(features)])


def rfe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive elimination with penalised logistic regression over the encoded contacts, keeping 20."""
    from tabspark.operators.selection import rfe

    enc, feats = load_encoded(spark, data_dir)
    ranking, _ = rfe(enc, "y", feats, n_select=20)
    return ranking


def logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logit of subscription (no intercept) on the twenty chosen features."""
    from tabspark.operators.models import logit_summary as fit

    enc, _ = load_encoded(spark, data_dir)
    return fit(enc, "y", LOGIT_FEATURES)


def _prune(df: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    from tabspark.operators.models import logit_summary as fit

    first = fit(df, "y", features)
    rows = first.select("feature", "p_value", "converged").collect()
    if rows and rows[0]["converged"]:
        kept = [r["feature"] for r in rows if r["p_value"] is not None and r["p_value"] <= P_CUT]
    else:
        kept = list(features)
    return first, fit(df, "y", kept) if kept else first.limit(0), kept


def logit_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every feature of the twenty-feature logit with p above 0.05 at once, then refit."""
    enc, _ = load_encoded(spark, data_dir)
    return _prune(enc, LOGIT_FEATURES)[1]


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised logistic classifier fitted on the training side, scoring the test contacts."""
    from tabspark.operators.models import logistic_regression, score_logistic

    split, feats = _split_encoded(spark, data_dir)
    fit = logistic_regression(split.where(F.col("side") == "train"), "y", feats)
    return score_logistic(fit, split.where(F.col("side") == "test"), ["contact_id", "y"])


def call_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscribers each tenth of the test contacts holds, ranked by what is known before the call.

    The length of the call is no feature, as it is only known afterwards.
    """
    from tabspark.operators.models import logistic_regression, score_logistic

    split, feats = _split_encoded(spark, data_dir)
    feats = [f for f in feats if f != "duration"]
    fit = logistic_regression(split.where(F.col("side") == "train"), "y", feats)
    return metrics.gains(score_logistic(fit, split.where(F.col("side") == "test"), ["contact_id", "y"]), "y", "probability", "contact_id")


def _campaign(spark: SparkSession, data_dir: str) -> dict:
    """Run the campaign model end to end and return its pieces (frames are lazy where possible)."""
    from tabspark.operators.models import logistic_regression, score_logistic
    from tabspark.operators.sampling import smote
    from tabspark.operators.selection import rfe

    checkpoint_root(spark)
    enc, feats = load_encoded(spark, data_dir)
    # one split, before any oversampling; it depends on the stored contacts alone, so every later step sees the same rows
    split = train_test_split(enc, "contact_id", 0.3, 0)
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    balanced = smote(_as_array(train, feats), "contact_id", "y", "features", k=5, seed=0).checkpoint()
    wide = _unpack(balanced, feats)
    ranking, kept20 = rfe(balanced, "y", feats, n_select=20, vector="features")
    first, second, kept = _prune(wide, kept20)
    fit = logistic_regression(wide, "y", kept)
    scored = score_logistic(fit, test, ["contact_id", "y"]).checkpoint()
    return {"split": split, "ranking": ranking, "logit_first": first, "logit_pruned": second,
            "kept": kept, "fit": fit, "test_scores": scored}


def campaign_response_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The campaign job; writes its ranking, logit summaries, evaluation and model, returns test scores."""
    out_dir = out_dir or f"{checkpoint_root(spark)}/tabspark-tables"
    r = _campaign(spark, data_dir)
    scored = r["test_scores"]
    write_run(r["ranking"], out_dir, "bank_campaign_feature_ranking")
    write_run(r["logit_first"], out_dir, "bank_campaign_logit_first")
    write_run(r["logit_pruned"], out_dir, "bank_campaign_logit_pruned")
    write_run(metrics.accuracy(scored, "y", "prediction"), out_dir, "bank_campaign_accuracy")
    write_run(metrics.confusion_matrix(scored, "y", "prediction", classes=[0, 1]), out_dir, "bank_campaign_confusion")
    write_run(metrics.classification_report(scored, "y", "prediction", classes=[0, 1]), out_dir, "bank_campaign_report")
    write_run(metrics.roc_auc(scored, "y", "probability"), out_dir, "bank_campaign_auc")
    # these are read again by other jobs, which must know the contacts they came from
    source = F.lit(_contacts_digest(spark, data_dir)).alias("contacts")
    write_run(metrics.roc_curve(scored, "y", "probability").select("*", source), out_dir, "bank_campaign_roc")
    write_run(r["split"].select("contact_id", "side", source), out_dir, "bank_campaign_split")
    fit = r["fit"]
    model = spark.createDataFrame([*zip(fit.features, map(float, fit.coefficients[0])), ("intercept", float(fit.intercepts[0]))], "term string, coef double")
    write_run(model.select("*", source), out_dir, "bank_campaign_model")
    return scored


def _contacts_digest(spark: SparkSession, data_dir: str) -> str:
    """Number and summed hashes of the contact rows: the same for the same rows in any order."""
    hashes = F.xxhash64(*[quoted(c) for c in BANK_COLUMNS]).cast("decimal(38,0)")
    n, total = read_table(spark, data_dir, "bank_contacts").agg(F.count("*"), F.sum(hashes)).first()
    return f"{n}:{total}"


def _campaign_tables(spark: SparkSession, data_dir: str, out_dir: str, names: list[str]) -> list[DataFrame]:
    """Tables that the campaign job wrote for the contacts as they are now; it runs first if the newest are of others."""
    digest = _contacts_digest(spark, data_dir)
    for attempt in range(2):
        paths = [latest_run(spark, out_dir, name) for name in names]
        if all(paths):
            tables = [spark.read.parquet(p) for p in paths]
            if all("contacts" in t.columns and not t.where(F.col("contacts") == digest).isEmpty() for t in tables):
                return [t.drop("contacts") for t in tables]
        if not attempt:
            campaign_response_model(spark, data_dir, out_dir)
    raise RuntimeError("the contacts changed while the campaign job ran")


def campaign_roc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ROC points of the campaign model on its held-out contacts, from the highest probability down."""
    points, = _campaign_tables(spark, data_dir, out_dir or f"{checkpoint_root(spark)}/tabspark-tables", ["bank_campaign_roc"])
    return points.orderBy("point").select("threshold", "fpr", "tpr")


def score_contacts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every clean contact with the campaign model and write the score table.

    The newest saved model and split are used if they come from the same
    contacts; else the campaign job runs first.
    """
    out_dir = out_dir or f"{checkpoint_root(spark)}/tabspark-tables"
    model, split = _campaign_tables(spark, data_dir, out_dir, ["bank_campaign_model", "bank_campaign_split"])
    coefs = {r["term"]: r["coef"] for r in model.collect()}
    enc, _ = load_encoded(spark, data_dir)
    z = F.lit(coefs.pop("intercept"))
    for f, w in coefs.items():
        z = z + F.lit(w) * (quoted(f).cast("double") if f in enc.columns else F.lit(0.0))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    scored = enc.join(split, "contact_id", "left").select(
        "contact_id", "y", prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction"),
        F.coalesce(F.col("side") == "test", F.lit(False)).alias("on_test_side"))
    path = write_run(scored, out_dir, "bank_contact_scores")
    return spark.read.parquet(path)
