"""Passenger survival jobs: hypothesis tests, distributions and model comparison.

Two labelled lists share one schema: the training list and the hold-out
list.  Exact repeated rows count once.  The testing jobs use the training
list; the models are fitted on the training list and scored on the
hold-out list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.columns import encode_values, quoted
from tabspark.operators import correlation, distributions, inference, metrics, models, prepare
from tabspark.operators.least_squares import anova_terms
from tabspark.operators.tree import fit_tree
from tabspark.session import checkpoint_root
from tabspark.sources.sink import write_run
from tabspark.sources.tables import PASSENGERS, read_table

PASSENGER_COLUMNS = [f.name for f in PASSENGERS.fields]
FACTORS = ["Sex", "Pclass", "Embarked"]
PORTS = ["C", "Q", "S"]
FEATURES = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked_C", "Embarked_Q", "Embarked_S"]
SURVIVAL_FEATURES = list(FEATURES)
FARE_FEATURES = ["Survived"] + [f for f in FEATURES if f != "Fare"]


def sex_code(c: str = "Sex"):
    """male 1, female 0."""
    return encode_values(c, {"male": 1, "female": 0}).cast("int")


def load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training list with exact repeated rows counted once."""
    return read_table(spark, data_dir, "passengers_train").distinct()


# ------------------------------------------------------------------ ingest

def validate(df: DataFrame) -> DataFrame:
    reasons = [
        F.when(~F.col("Pclass").isin(1, 2, 3) | F.col("Pclass").isNull(), F.lit("Pclass")),
        F.when(~F.col("Sex").isin("male", "female") | F.col("Sex").isNull(), F.lit("Sex")),
        F.when(F.col("Embarked").isNotNull() & ~F.col("Embarked").isin(*PORTS), F.lit("Embarked")),
        F.when(~F.col("Survived").isin(0, 1) | F.col("Survived").isNull(), F.lit("Survived")),
        F.when(F.col("Age") < 0, F.lit("Age")),
        F.when(F.col("Fare") < 0, F.lit("Fare")),
    ]
    return df.withColumn("reason", F.nullif(F.concat_ws("; ", *reasons), F.lit("")))


def ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): both lists as one typed table marked by ``split``, repeats once."""
    lists = [read_table(spark, data_dir, f"passengers_{s}").distinct().withColumn("split", F.lit(s)) for s in ("train", "test")]
    checked = validate(lists[0].unionByName(lists[1]))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    return good, checked.where(F.col("reason").isNotNull())


def passengers_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the combined passenger table and its quarantine as new runs; return the table as written."""
    out_dir = out_dir or f"{checkpoint_root(spark)}/tabspark-tables"
    good, bad = ingest(spark, data_dir)
    write_run(bad, out_dir, "passengers_quarantine")
    return spark.read.parquet(write_run(good, out_dir, "passengers"))


# ------------------------------------------------------------------ tests and summaries

def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square tests of survival against sex, class and port of embarkation."""
    return inference.chi_square(load_train(spark, data_dir), FACTORS, "Survived")


def survival_crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival counts by sex, class and port with row, column and grand totals."""
    return inference.crosstab_with_totals(load_train(spark, data_dir), FACTORS, "Survived")


def fare_class_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of fare on class number."""
    return inference.ols_line(load_train(spark, data_dir), "Fare", "Pclass")


def _anova(train: DataFrame) -> DataFrame:
    num = inference.anova_one_way(train, "Fare", "Pclass", categorical=False)
    fac = inference.anova_one_way(train, "Fare", "Pclass", categorical=True)
    return num.select(F.lit("numeric").alias("coding"), "*").unionByName(fac.select(F.lit("factor").alias("coding"), "*"))


def fare_class_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA of fare by class, class as a 1-df number and as a factor."""
    return _anova(load_train(spark, data_dir))


def fare_terms_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes explain the fare once all the others are accounted for."""
    return anova_terms(load_train(spark, data_dir), "Fare", ["Pclass", "Sex", "Embarked"], ["Age", "SibSp", "Parch"])


def fare_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey HSD comparisons of mean fare between every pair of classes."""
    return inference.tukey_hsd(load_train(spark, data_dir), "Fare", "Pclass")


CORR_VARIABLES = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"]


def _survival_corr(train: DataFrame) -> DataFrame:
    return correlation.corr_matrix(train, CORR_VARIABLES, {"Sex": sex_code()})


def survival_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of survival, sex (male 1) and the numeric columns."""
    return _survival_corr(load_train(spark, data_dir))


def normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood normal fit (mean, population deviation) of age and of fare."""
    return distributions.fit_normal(load_train(spark, data_dir), ["Age", "Fare"])


def density_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histograms of age and fare beside their fitted normal densities."""
    train = load_train(spark, data_dir).select("Age", "Fare").cache()
    a = distributions.density_vs_normal(train, "Age")
    b = distributions.density_vs_normal(train, "Fare")
    return a.unionByName(b)


def _class_survival(train: DataFrame) -> DataFrame:
    return train.where(F.col("Pclass").isNotNull()).groupBy("Pclass").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Survived").alias("survival_rate"))


def class_survival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per passenger class."""
    return _class_survival(load_train(spark, data_dir))


def survival_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint counts of survival against fare and age (50 bins each) and class (one bin per class)."""
    train = load_train(spark, data_dir).select("Survived", "Fare", "Age", "Pclass")
    parts = []
    for col in ["Fare", "Age"]:
        vals = train.where(F.col(col).isNotNull()).select("Survived", F.col(col).cast("double").alias("x"))
        rng = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx")).select(
            F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
            F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
        # the range is one row
        b = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) * 50.0 / (F.col("hi") - F.col("lo"))).cast("int") + 1, F.lit(1)), F.lit(50))
        counts = vals.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin"), "Survived", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
        width = (F.col("hi") - F.col("lo")) / 50.0
        parts.append(counts.select(F.lit(col).alias("x_column"), "bin", "Survived",
                                   (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                                   F.when(F.col("bin") == 50, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"),
                                   "n"))
    cls = train.where(F.col("Pclass").isNotNull()).groupBy("Pclass", "Survived").agg(F.count(F.lit(1)).alias("n"))
    parts.append(cls.select(F.lit("Pclass").alias("x_column"), F.col("Pclass").cast("int").alias("bin"), "Survived",
                            F.col("Pclass").cast("double").alias("bin_low"), F.col("Pclass").cast("double").alias("bin_high"), "n"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("x_column", F.col("bin").cast("int"), "Survived", "bin_low", "bin_high", F.col("n").cast("long"))


def class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled features per survival class: the data behind a parallel-coordinates view."""
    train = load_train(spark, data_dir).withColumn("Sex", sex_code())
    kept = prepare.drop_missing(train, ["Pclass", "Sex", "Age", "SibSp", "Parch", "Fare"])
    return distributions.class_profiles(kept, "Survived", ["Pclass", "Age", "SibSp", "Parch", "Fare"], raw=["Sex"])


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passenger testing job as one long table (section, item, value)."""
    train = load_train(spark, data_dir)
    chi = inference.chi_square(train, FACTORS, "Survived")
    fields = ["statistic", "df", "p_value", "df_margins", "p_value_margins"]
    stack = ", ".join(f"'{f}', CAST({f} AS DOUBLE)" for f in fields)
    chi_l = chi.select("factor", F.expr(f"stack({len(fields)}, {stack}) as (field, value)")).select(
        F.lit("chi_square").alias("section"), F.concat_ws("|", "factor", "field").alias("item"), "value")
    an = _anova(train)
    afields = ["sum_sq", "df", "F", "p_value"]
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in afields)
    an_l = an.select("coding", "term", F.expr(f"stack({len(afields)}, {stack}) as (field, value)")).select(
        F.lit("anova").alias("section"), F.concat_ws("|", "coding", "term", "field").alias("item"), "value")
    tk = inference.tukey_hsd(train, "Fare", "Pclass")
    tfields = ["meandiff", "p_adj", "lower", "upper", "reject"]
    stack = ", ".join(f"'{f}', CAST({f} AS DOUBLE)" for f in tfields)
    tk_l = tk.select(F.concat_ws("-", "group1", "group2").alias("pair"), F.expr(f"stack({len(tfields)}, {stack}) as (field, value)")).select(
        F.lit("tukey").alias("section"), F.concat_ws("|", "pair", "field").alias("item"), "value")
    cr = _survival_corr(train).select(F.lit("survival_corr").alias("section"), F.concat_ws("|", "var_a", "var_b").alias("item"),
                                      F.col("r").alias("value"))
    nf = distributions.fit_normal(train, ["Age", "Fare"])
    stack = "'n', CAST(n AS DOUBLE), 'mean', mean, 'sd', sd"
    nf_l = nf.select("column", F.expr(f"stack(3, {stack}) as (field, value)")).select(
        F.lit("normal_fit").alias("section"), F.concat_ws("|", "column", "field").alias("item"), "value")
    cs = _class_survival(train).select(F.lit("class_survival").alias("section"), F.col("Pclass").cast("string").alias("item"),
                                       F.col("survival_rate").alias("value"))
    out = chi_l
    for p in [an_l, tk_l, cr, nf_l, cs]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ model inputs

def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lists as numeric model inputs (repeats once; text columns dropped before incomplete rows)."""
    lists = {s: read_table(spark, data_dir, f"passengers_{s}").distinct().drop("Name", "Ticket", "Cabin") for s in ("train", "test")}
    lists = {s: prepare.drop_missing(d) for s, d in lists.items()}
    learned = [r[0] for r in lists["train"].select("Embarked").distinct().collect()]
    out = None
    for s, d in lists.items():
        enc = d.select(F.lit(s).alias("split"), "PassengerId", "Survived", "Pclass", sex_code().alias("Sex"), "Age", "SibSp",
                       "Parch", "Fare", *[((F.col("Embarked") == F.lit(p)) & F.lit(p in learned)).cast("int").alias(f"Embarked_{p}")
                                          for p in PORTS])
        enc = prepare.drop_missing(enc, ["Sex"])
        out = enc if out is None else out.unionByName(enc)
    return out


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared passenger rows of both lists, marked by split."""
    return prepared(spark, data_dir)


def _scaled(prep: DataFrame) -> DataFrame:
    state = prepare.fit_standard_scale(prep.where(F.col("split") == "train"), FEATURES)
    return prepare.apply_standard_scale(prep, state)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows standardised with the training list's mean and population deviation."""
    return _scaled(prepared(spark, data_dir))


def _reported(spark: SparkSession, scored: DataFrame, measure: Callable[[DataFrame], DataFrame], out_dir: str | None, name: str) -> DataFrame:
    """Write the model's hold-out measure as a new run of table ``name``; return the predictions it was taken from."""
    out_dir = out_dir or f"{checkpoint_root(spark)}/tabspark-tables"
    scored = scored.checkpoint()
    write_run(measure(scored), out_dir, name)
    return scored


def _survival_accuracy(scored: DataFrame) -> DataFrame:
    right = F.count_if(F.col("Survived") == F.col("prediction"))
    return scored.agg(F.count("*").alias("n"), right.alias("n_correct"), (right / F.nullif(F.count("*"), F.lit(0))).alias("accuracy"))


def _linear_survival(scaled: DataFrame) -> DataFrame:
    fit = models.linear_regression(scaled.where(F.col("split") == "train"), "Survived", SURVIVAL_FEATURES)
    test = scaled.where(F.col("split") == "test")
    return test.select("PassengerId", "Survived", fit.prediction().alias("score")) \
        .withColumn("prediction", (F.col("score") >= 0.5).cast("int"))


def linear_survival(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least-squares survival score on standardised features, cut at 0.5, on the hold-out list."""
    return _reported(spark, _linear_survival(_scaled(prepared(spark, data_dir))), _survival_accuracy, out_dir, "passenger_linear_survival_accuracy")


def _linear_fare(prep: DataFrame) -> DataFrame:
    fit = models.linear_regression(prep.where(F.col("split") == "train"), "Fare", FARE_FEATURES)
    test = prep.where(F.col("split") == "test")
    sd = test.agg(F.stddev_pop("Fare").alias("sd"))
    # one-row table of the deviation
    return test.crossJoin(F.broadcast(sd)).select(
        "PassengerId", "Fare", fit.prediction().alias("prediction"), "sd") \
        .withColumn("within", F.abs(F.col("prediction") - F.col("Fare")) <= F.col("sd")).drop("sd")


def linear_fare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least-squares fare from the other prepared columns; hold-out predictions within one deviation."""
    return _reported(spark, _linear_fare(prepared(spark, data_dir)), lambda d: metrics.within_tolerance(d, "Fare", "prediction"), out_dir, "passenger_linear_fare_within_deviation")


def _mlp_survival(scaled: DataFrame) -> DataFrame:
    from tabspark.operators.neural import mlp_binary_classifier

    model = mlp_binary_classifier(scaled.where(F.col("split") == "train"), "Survived", SURVIVAL_FEATURES, seed=0,
                                  key="PassengerId")
    return model.predict(scaled.where(F.col("split") == "test"), ["PassengerId", "Survived"])


def mlp_survival(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Neural network classifier of survival (three hidden layers of 30) on the hold-out list."""
    rows = _scaled(prepared(spark, data_dir)).cache()
    scored = _reported(spark, _mlp_survival(rows), _survival_accuracy, out_dir, "passenger_mlp_survival_accuracy")
    rows.unpersist()
    return scored


def _mlp_fare(prep: DataFrame) -> DataFrame:
    from tabspark.operators.neural import mlp_regressor

    model = mlp_regressor(prep.where(F.col("split") == "train"), "Fare", FARE_FEATURES, seed=0, key="PassengerId")
    return model.predict(prep.where(F.col("split") == "test"), ["PassengerId", "Fare"])


def mlp_fare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Neural network regressor of fare (three hidden layers of 30, squared loss) on the hold-out list."""
    rows = prepared(spark, data_dir).cache()
    scored = _reported(spark, _mlp_fare(rows), lambda d: metrics.r2_score(d, "Fare", "prediction"), out_dir, "passenger_mlp_fare_r2")
    rows.unpersist()
    return scored


def _tree_survival(scaled: DataFrame) -> DataFrame:
    tree = fit_tree(scaled.where(F.col("split") == "train"), "Survived", SURVIVAL_FEATURES, min_split=20, seed=99)
    return tree.predict(scaled.where(F.col("split") == "test"), ["PassengerId", "Survived"])


def tree_survival(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gini decision tree of survival splitting only nodes of 20 rows or more, on the hold-out list."""
    rows = _scaled(prepared(spark, data_dir)).cache()
    scored = _reported(spark, _tree_survival(rows), _survival_accuracy, out_dir, "passenger_tree_survival_accuracy")
    rows.unpersist()
    return scored


def class_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket class by a multinomial logistic model of the standardised other columns but survival, on the hold-out list."""
    rows = prepared(spark, data_dir).withColumn("ticket_class", F.col("Pclass"))
    scaled = _scaled(rows)
    fit = models.softmax_regression(scaled.where(F.col("split") == "train"), "ticket_class", [f for f in FEATURES if f != "Pclass"])
    scored = fit.scored(scaled.where(F.col("split") == "test"))
    return scored.select("PassengerId", F.col("ticket_class").alias("Pclass"), "prediction", "probability")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows comparing the linear, neural and tree models on the hold-out list."""
    prep = prepared(spark, data_dir).checkpoint()
    scaled = _scaled(prep).cache()
    n_test = prep.where(F.col("split") == "test").count()
    results = []
    acc = metrics.accuracy(_linear_survival(scaled), "Survived", "prediction").first()["accuracy"]
    results.append(("linear", "Survived", "accuracy", acc))
    n_within = _linear_fare(prep).where("within").count()
    results.append(("linear", "Fare", "within_one_sd", float(n_within)))
    acc = metrics.accuracy(_mlp_survival(scaled), "Survived", "prediction").first()["accuracy"]
    results.append(("mlp", "Survived", "accuracy", acc))
    r2 = metrics.r2_score(_mlp_fare(prep), "Fare", "prediction").first()["r2"]
    results.append(("mlp", "Fare", "r2", r2))
    acc = metrics.accuracy(_tree_survival(scaled), "Survived", "prediction").first()["accuracy"]
    results.append(("tree", "Survived", "accuracy", acc))
    return spark.createDataFrame([(m, t, k, None if v is None else float(v), n_test) for m, t, k, v in results],
                                 "model string, target string, metric string, value double, n_test bigint")
