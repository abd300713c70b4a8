"""Hypothesis tests reduced to small sufficient statistics on Spark.

Each test aggregates the full table once (counts, group moments or
regression moments); p-values and critical values are computed on that
reduced result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.functions.columns import quoted
from tabspark.functions.tails import chi2_sf, f_sf, studentized_range_quantile, studentized_range_sf


def factor_cells(df: DataFrame, factors: Sequence[str], target: str) -> DataFrame:
    """Counts per (factor, level, target value) for several factors in one pass, zero cells included.

    Rows where the factor (or the target) is NULL are left out of that
    factor's table; levels and target values are those present in it.
    """
    stack = ", ".join(f"'{f}', CAST(`{f}` AS STRING)" for f in factors)
    long = df.select(F.expr(f"stack({len(factors)}, {stack}) as (factor, level)"), quoted(target).alias("__t")) \
        .where(F.col("level").isNotNull() & F.col("__t").isNotNull())
    counts = long.groupBy("factor", "level", "__t").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.select("factor", "level").distinct()
    targets = counts.select("factor", "__t").distinct()
    # levels x target values per factor: bounded by the categories, not the rows
    grid = levels.join(targets, "factor")
    return grid.join(counts, ["factor", "level", "__t"], "left").select(
        "factor", "level", F.col("__t").alias(target), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def chi_square(df: DataFrame, factors: Sequence[str], target: str, alpha: float = 0.05) -> DataFrame:
    """Pearson chi-square test of independence of ``target`` from each factor (no continuity correction).

    Returns factor, statistic, df = (r-1)(c-1), p_value, df_margins = r c and
    p_value_margins (the figures obtained when the totals row and column are
    counted as cells; the statistic is unchanged), and reject = p < alpha.
    """
    cells = factor_cells(df, factors, target)
    by_level = Window.partitionBy("factor", "level")
    by_target = Window.partitionBy("factor", target)
    by_factor = Window.partitionBy("factor")
    e = F.sum("n").over(by_level) * F.sum("n").over(by_target) / F.sum("n").over(by_factor)
    terms = cells.withColumn("__e", e).withColumn("__x", F.pow(F.col("n") - F.col("__e"), 2) / F.col("__e"))
    st = terms.groupBy("factor").agg(F.sum("__x").alias("s"), F.count_distinct("level").alias("r"),
                                     F.count_distinct(target).alias("c"))
    dof = ((F.col("r") - 1) * (F.col("c") - 1)).cast("int")
    dfm = (F.col("r") * F.col("c")).cast("int")
    ok = dof > 0
    stat = F.when(ok, F.col("s"))
    out = st.select("factor", stat.alias("statistic"), dof.alias("df"), F.when(ok, chi2_sf(F.col("s"), dof)).alias("p_value"),
                    dfm.alias("df_margins"), F.when(ok, chi2_sf(F.col("s"), dfm)).alias("p_value_margins"))
    return out.withColumn("reject", F.col("p_value") < F.lit(alpha))


def crosstab_with_totals(df: DataFrame, factors: Sequence[str], target: str, total: str = "All") -> DataFrame:
    """Per factor: counts per (level, target value), zero cells included, plus row, column and grand totals.

    Columns factor, level, <target>_label, n; ``All`` marks a total.
    """
    cells = factor_cells(df, factors, target)
    lab = f"{target.lower()}_label"
    c = cells.select("factor", "level", F.col(target).cast("string").alias(lab), "n")
    row_tot = cells.groupBy("factor", "level").agg(F.sum("n").alias("n")).select("factor", "level", F.lit(total).alias(lab), "n")
    col_tot = cells.groupBy("factor", target).agg(F.sum("n").alias("n")).select(
        "factor", F.lit(total).alias("level"), F.col(target).cast("string").alias(lab), "n")
    grand = cells.groupBy("factor").agg(F.sum("n").alias("n")).select("factor", F.lit(total).alias("level"), F.lit(total).alias(lab), "n")
    return c.unionByName(row_tot).unionByName(col_tot).unionByName(grand).select("factor", "level", lab, F.col("n").cast("long"))


def ols_line(df: DataFrame, y: str, x: str) -> DataFrame:
    """Least-squares line of y on x over rows with both: n, intercept, slope, rss, r2 (NULL if x is constant)."""
    yc, xc = quoted(y).cast("double"), quoted(x).cast("double")
    st = df.agg(F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"), F.regr_sxy(yc, xc).alias("sxy"),
                F.regr_syy(yc, xc).alias("syy"), F.regr_avgx(yc, xc).alias("mx"), F.regr_avgy(yc, xc).alias("my"))
    ok = F.col("sxx") > 0
    slope = F.col("sxy") / F.col("sxx")
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return st.select(F.col("n").cast("long"), F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
                     F.when(ok, slope).alias("slope"), F.when(ok, rss).alias("rss"),
                     F.when(ok & (F.col("syy") > 0), 1.0 - rss / F.col("syy")).alias("r2"))


def group_moments(df: DataFrame, y: str, group: str) -> DataFrame:
    """n, mean and sum of squared deviations of y per non-null group (rows with y present)."""
    used = df.where(quoted(y).isNotNull() & quoted(group).isNotNull())
    return used.groupBy(quoted(group).alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(quoted(y)).alias("mean"),
        (F.coalesce(F.var_pop(quoted(y)), F.lit(0.0)) * F.count(F.lit(1))).alias("ss"))


def anova_one_way(df: DataFrame, y: str, term: str, categorical: bool) -> DataFrame:
    """ANOVA table of y on one term: rows (term, Residual) with sum_sq, df, F, p_value.

    A numeric term is a 1-df linear trend; a categorical one has a level per group.
    """
    if categorical:
        g = group_moments(df, y, term)
        st = g.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"), F.sum(F.col("n") * F.col("mean")).alias("sy"),
                   F.sum("ss").alias("within"), F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("sy2"))
        between = F.greatest(F.col("sy2") - F.col("sy") * F.col("sy") / F.col("N"), F.lit(0.0))
        base = st.select(between.alias("ss_t"), (F.col("k") - 1).cast("double").alias("df_t"),
                         F.col("within").alias("ss_r"), (F.col("N") - F.col("k")).cast("double").alias("df_r"))
    else:
        yc, xc = quoted(y).cast("double"), quoted(term).cast("double")
        st = df.agg(F.regr_count(yc, xc).alias("n"), F.regr_sxx(yc, xc).alias("sxx"), F.regr_sxy(yc, xc).alias("sxy"),
                    F.regr_syy(yc, xc).alias("syy"))
        ss_t = F.when(F.col("sxx") > 0, F.col("sxy") * F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
        base = st.select(ss_t.alias("ss_t"), F.lit(1.0).alias("df_t"),
                         F.greatest(F.col("syy") - ss_t, F.lit(0.0)).alias("ss_r"), (F.col("n") - 2).cast("double").alias("df_r"))
    fstat = F.when((F.col("df_t") > 0) & (F.col("df_r") > 0) & (F.col("ss_r") > 0),
                   (F.col("ss_t") / F.col("df_t")) / (F.col("ss_r") / F.col("df_r")))
    t = base.select(F.lit(term).alias("term"), F.col("ss_t").alias("sum_sq"), F.col("df_t").alias("df"), fstat.alias("F"),
                    f_sf(fstat, F.col("df_t"), F.col("df_r")).alias("p_value"))
    r = base.select(F.lit("Residual").alias("term"), F.col("ss_r").alias("sum_sq"), F.col("df_r").alias("df"),
                    F.lit(None).cast("double").alias("F"), F.lit(None).cast("double").alias("p_value"))
    return t.unionByName(r)


def tukey_hsd(df: DataFrame, y: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Tukey HSD for every pair of groups g1 < g2 (Tukey-Kramer for unequal sizes).

    meandiff = mean2 - mean1, interval meandiff +/- q se with
    se = sqrt(MSE / 2 (1/n1 + 1/n2)), q the (1 - alpha) studentized range
    quantile, p_adj its upper tail at |meandiff| / se.
    """
    spark = df.sparkSession
    g = [tuple(r) for r in group_moments(df, y, group).orderBy("g").collect()]
    k = len(g)
    total = sum(r[1] for r in g)
    dfe = total - k
    mse = sum(r[3] for r in g) / dfe if dfe > 0 else None
    rows = []
    if k >= 2 and mse is not None and mse > 0:
        q = studentized_range_quantile(1 - alpha, k, dfe)
        for i in range(k):
            for j in range(i + 1, k):
                g1, n1, m1, _ = g[i]
                g2, n2, m2, _ = g[j]
                se = (mse / 2.0 * (1.0 / n1 + 1.0 / n2)) ** 0.5
                d = m2 - m1
                p = studentized_range_sf(abs(d) / se, k, dfe)
                p = min(1.0, max(0.0, p))
                rows.append((g1, g2, d, p, d - q * se, d + q * se, bool(p < alpha)))
    gtype = df.schema[group].dataType.simpleString()
    return spark.createDataFrame(rows, f"group1 {gtype}, group2 {gtype}, meandiff double, p_adj double, "
                                       "lower double, upper double, reject boolean")
