"""Models: logistic (binary and multinomial), logit inference and least squares.

Tasks reduce their rows to sums whose size depends on the model only, and the
driver solves for the coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.functions.columns import any_null, quoted
from tabspark.functions.tails import normal_two_sided
from tabspark.operators.newton import Model, NewtonResult, fit_models, fit_packed, packed_rows

# ------------------------------------------------------------------ logistic models

@dataclass
class LogisticFit:
    features: list[str]
    coefficients: np.ndarray  # classes x features (one row for binomial)
    intercepts: np.ndarray
    family: str
    converged: bool = True

    def margin(self) -> Column:
        """Linear score of class 1 against class 0 on a frame holding the feature columns."""
        if self.family == "binomial":
            w, b = self.coefficients[0], float(self.intercepts[0])
        else:
            w, b = self.coefficients[1] - self.coefficients[0], float(self.intercepts[1] - self.intercepts[0])
        z = F.lit(b)
        for f, wi in zip(self.features, w):
            z = z + F.lit(float(wi)) * quoted(f).cast("double")
        return z

    def probability(self) -> Column:
        """P(class 1), computed as a native expression."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))


def logistic_regression(df: DataFrame, label: str, features: Sequence[str], c: float = 1.0,
                        family: str = "binomial", init: np.ndarray | None = None, tol: float = 1e-9) -> LogisticFit:
    """Logistic regression with intercept minimising sum(log-loss) + |w|^2 / (2 c) on raw features.

    ``family='multinomial'`` fits one coefficient row per class (two classes)
    with the penalty on both rows; its optimum is the binary model with the
    penalty halved, split evenly between the two rows with opposite signs.
    Labels other than 0 and 1 raise a ValueError there; ``softmax_regression``
    takes any number of classes.
    """
    features = list(features)
    if family == "multinomial" and not df.where(~F.col(label).isin(0, 1)).isEmpty():
        raise ValueError(f"{label} has values other than 0 and 1")
    result, = fit_models(df, features, label, [Model(start=init)], l2=penalty(c, family), tol=tol)
    return logistic_fit(result, features, family)


def penalty(c: float, family: str) -> float:
    """Weight of half the squared coefficients of class 1 against class 0."""
    return 1.0 / c if family == "binomial" else 0.5 / c


def logistic_fit(res: NewtonResult, features: Sequence[str], family: str) -> LogisticFit:
    """The model behind a fit of class 1 against class 0."""
    w, b = res.beta[:-1], res.beta[-1]
    if family == "binomial":
        return LogisticFit(list(features), w[None, :], np.array([b]), family, res.converged)
    return LogisticFit(list(features), np.vstack([-w / 2.0, w / 2.0]), np.array([-b / 2.0, b / 2.0]), family, res.converged)


@dataclass
class SoftmaxFit:
    features: list[str]
    classes: list
    coefficients: np.ndarray  # classes x features
    intercepts: np.ndarray
    converged: bool = True

    def scored(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the most probable class (ties: the smaller), and its ``probability``; NULL without any class."""
        if not self.classes:
            return df.select("*", F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability"))
        margins = []
        for w, b in zip(self.coefficients, self.intercepts):
            z = F.lit(float(b))
            for f, wi in zip(self.features, w):
                z = z + F.lit(float(wi)) * quoted(f).cast("double")
            margins.append(z)
        held = df.withColumn("__z", F.array(*margins))
        top = F.array_max("__z")
        total = F.aggregate("__z", F.lit(0.0), lambda s, z: s + F.exp(z - top))
        at = F.array_position("__z", top).cast("int")
        return held.select(*[quoted(c) for c in df.columns], F.element_at(F.array(*map(F.lit, self.classes)), at).alias("prediction"),
                           (F.lit(1.0) / total).alias("probability"))


def softmax_regression(df: DataFrame, label: str, features: Sequence[str], c: float = 1.0, tol: float = 1e-9) -> SoftmaxFit:
    """Multinomial logistic regression over all classes present, each with an intercept and a coefficient per feature.

    Minimises the sum of log-losses + |w|^2 / (2 c) over the coefficients of all
    classes; of the equally good intercepts it takes those that add up to 0.
    Rows with a NULL label or feature are left out.
    """
    features = list(features)
    rows = df.where(~any_null([*features, label]))
    classes = sorted(r[0] for r in rows.select(quoted(label)).distinct().collect())
    if len(classes) < 2:
        return SoftmaxFit(features, classes, np.zeros((len(classes), len(features))), np.zeros(len(classes)))
    code = F.array_position(F.array(*map(F.lit, classes)), quoted(label)) - 1
    data = rows.select(*[quoted(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)], code.alias("label"))
    # two classes have one set of coefficients in a fit: half the penalty, shared between them
    family = "multinomial" if len(classes) == 2 else "binomial"
    result, = fit_models(data, data.columns[:-1], "label", l2=penalty(c, family), classes=len(classes), tol=tol)
    if len(classes) == 2:
        pair = logistic_fit(result, features, family)
        return SoftmaxFit(features, classes, pair.coefficients, pair.intercepts, pair.converged)
    beta = result.beta.reshape(len(classes), -1)
    return SoftmaxFit(features, classes, beta[:, :-1], beta[:, -1] - beta[:, -1].mean(), result.converged)


def score_logistic(fit: LogisticFit, df: DataFrame, keep: Sequence[str], at: float = 0.5) -> DataFrame:
    """Columns ``keep`` plus probability of class 1 and prediction = probability >= at."""
    return df.select(*[quoted(c) for c in keep], fit.probability().alias("probability")) \
        .withColumn("prediction", (F.col("probability") >= F.lit(at)).cast("int"))


# ------------------------------------------------------------------ logit inference

LOGIT_SUMMARY_SCHEMA = ("feature string, coef double, std_err double, z double, p_value double, ci_low double, "
                        "ci_high double, log_likelihood double, aic double, bic double, pseudo_r2 double, converged boolean")
# two-sided 95% normal quantile
Z975 = 1.959964
# least eigenvalue of the scaled information matrix for each row, below which features count as dependent
RANK_TOLERANCE = 1e-11
SEPARATION_PASSES = 20  # a fit that hasn't converged by then is tested for a plane between the classes
SAME_SIDE = 1e-6


def _separates(data: DataFrame, features: Sequence[str], direction: np.ndarray) -> bool:
    """Whether no row lies on the wrong side of the plane across ``direction``, and some lie on the right one."""
    z = F.lit(float(direction[-1]) if len(direction) > len(features) else 0.0)
    for f, w in zip(features, direction):
        z = z + F.lit(float(w)) * F.col(f)
    side = data.agg(F.min(z * (2 * F.col("label") - 1)).alias("least"), F.max(F.abs(z)).alias("most")).first()
    return side["most"] > 0 and side["least"] >= -SAME_SIDE * side["most"]


def logit_summary(df: DataFrame, label: str, features: Sequence[str], intercept: bool = False,
                  max_iter: int = 100) -> DataFrame:
    """Unpenalised maximum-likelihood logit with standard errors from the inverse information matrix.

    ``converged`` is false and the numbers are NULL when the estimate does not
    exist: features that depend on each other linearly, or a plane that parts
    the classes.  Features are fitted in units of their own size, so neither
    test nor any other result depends on the units they come in.
    """
    spark = df.sparkSession
    features = list(features)
    names = features + (["intercept"] if intercept else [])
    fail = spark.createDataFrame([(f, None, None, None, None, None, None, None, None, None, None, False) for f in names],
                                 LOGIT_SUMMARY_SCHEMA)
    if any(f not in df.columns for f in features):
        return fail
    safe = [f"f{i}" for i in range(len(features))]
    sizes = df.select(*[F.sqrt(F.avg(F.pow(quoted(f).cast("double"), 2))).alias(s) for f, s in zip(features, safe)],
                      F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("n1")).first()
    n, n1 = sizes["n"], float(sizes["n1"] or 0.0)
    size = np.array([sizes[s] or 0.0 for s in safe])
    if n == 0 or not np.all(size > 0):
        return fail
    data = df.select(*[(quoted(f).cast("double") / F.lit(float(u))).alias(s) for f, s, u in zip(features, safe, size)],
                     F.col(label).cast("double").alias("label"))
    packed = packed_rows(data, safe, "label").cache()
    try:
        start, = fit_packed(packed, len(safe), intercept=intercept, max_iter=0)
        if np.linalg.eigvalsh(start.hessian).min() <= RANK_TOLERANCE * n:
            return fail
        res, = fit_packed(packed, len(safe), intercept=intercept, max_iter=min(max_iter, SEPARATION_PASSES), exact_hessian=True)
        if not res.converged:
            # where a plane parts the classes, steps across it go on for ever
            if not np.all(np.isfinite(res.step)) or _separates(data, safe, res.step):
                return fail
            res, = fit_packed(packed, len(safe), [Model(start=res.beta)], intercept=intercept, max_iter=max_iter, exact_hessian=True)
    finally:
        packed.unpersist()
    try:
        se = np.sqrt(np.diag(np.linalg.inv(res.hessian)))
    except np.linalg.LinAlgError:
        return fail
    if not res.converged or not np.all(np.isfinite(se)):
        return fail
    unit = np.concatenate([size, [1.0]])[: len(names)]
    coefficients, se = res.beta / unit, se / unit
    k = len(names)
    ll = res.loglik
    p = n1 / n
    ll0 = (n1 * math.log(p) if n1 > 0 else 0.0) + ((n - n1) * math.log(1 - p) if n - n1 > 0 else 0.0)
    pr2 = 1.0 - ll / ll0 if ll0 != 0 else None
    base = spark.createDataFrame([(nm, float(c), float(s)) for nm, c, s in zip(names, coefficients, se)],
                                 "feature string, coef double, std_err double")
    z = F.col("coef") / F.col("std_err")
    return base.select(
        "feature", "coef", "std_err", z.alias("z"), normal_two_sided(z).alias("p_value"),
        (F.col("coef") - Z975 * F.col("std_err")).alias("ci_low"), (F.col("coef") + Z975 * F.col("std_err")).alias("ci_high"),
        F.lit(ll).alias("log_likelihood"), F.lit(2 * k - 2 * ll).alias("aic"), F.lit(k * math.log(n) - 2 * ll).alias("bic"),
        F.lit(pr2).cast("double").alias("pseudo_r2"), F.lit(True).alias("converged"))


# ------------------------------------------------------------------ least squares

@dataclass
class LinearFit:
    features: list[str]
    coefficients: np.ndarray
    intercept: float
    n: int

    def prediction(self) -> Column:
        z = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.coefficients):
            z = z + F.lit(float(w)) * quoted(f).cast("double")
        return z


def linear_regression(df: DataFrame, label: str, features: Sequence[str], intercept: bool = True) -> LinearFit:
    """Ordinary least squares from one aggregation of cross-products.

    The p x p normal equations are summed on Spark (values centred on their
    means for accuracy) and solved by a minimum-norm least-squares solve, so
    collinear features are allowed: the fitted values are then still unique.
    """
    features = list(features)
    cols = features + [label]
    used = df.where(~any_null(cols))
    means = used.agg(F.count(F.lit(1)).alias("n"), *[F.avg(quoted(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = means["n"]
    if n == 0:
        return LinearFit(features, np.zeros(len(features)), float("nan"), 0)
    mu = [means[f"m{i}"] if intercept else 0.0 for i in range(len(cols))]
    cen = [quoted(c).cast("double") - F.lit(float(mu[i])) for i, c in enumerate(cols)]
    aggs = [F.sum(cen[i] * cen[j]).alias(f"s{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    row = used.agg(*aggs).first()
    p = len(features)
    g = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            g[i, j] = g[j, i] = row[f"s{i}_{j}"]
    xtx, xty = g[:p, :p], g[:p, p]
    w = np.linalg.pinv(xtx, rcond=1e-10) @ xty if p else np.zeros(0)
    b = mu[p] - float(np.dot(w, mu[:p])) if intercept else 0.0
    return LinearFit(features, w, b, n)
