"""Evaluation of predictions: accuracy, confusion, per-class report, ROC, AUC, R-squared.

Each takes any frame of labels and predictions or scores.  ROC and AUC work
on the table of distinct scores with distributed running totals, so their
cost does not depend on holding the rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabspark.functions.columns import quoted
from tabspark.operators.ordering import with_running_totals, with_row_index


def _c(c: str | Column) -> Column:
    return quoted(c) if isinstance(c, str) else c


def accuracy(df: DataFrame, label: str | Column, pred: str | Column) -> DataFrame:
    """n, n_correct and their ratio (NULL when n is 0)."""
    y, p = _c(label), _c(pred)
    used = df.where(y.isNotNull() & p.isNotNull())
    out = used.agg(F.count(F.lit(1)).alias("n"), F.count_if(y == p).alias("n_correct"))
    return out.select("n", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n").cast("double")).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str | Column, pred: str | Column, classes: list | None = None) -> DataFrame:
    """Counts per (actual, predicted) over the classes (given, or the union seen), zeros included."""
    y, p = _c(label), _c(pred)
    used = df.where(y.isNotNull() & p.isNotNull()).select(y.alias("actual"), p.alias("predicted"))
    counts = used.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    if classes is not None:
        grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "actual int, predicted int").coalesce(1)
    else:
        cls = counts.select(F.col("actual").alias("c")).union(counts.select(F.col("predicted").alias("c"))).distinct()
        # classes seen: bounded by the number of classes, not rows
        grid = cls.select(F.col("c").alias("actual")).crossJoin(F.broadcast(cls.select(F.col("c").alias("predicted"))))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def classification_report(df: DataFrame, label: str | Column, pred: str | Column, classes: list | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, with micro, macro and weighted averages (0/0 gives 0)."""
    cm = confusion_matrix(df, label, pred, classes)
    per = cm.groupBy(F.col("actual").alias("c")).agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("predicted").alias("c")).agg(F.sum("n").alias("pred_n"))
    t = per.join(predicted, "c", "full").select(
        "c", F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("pred_n", F.lit(0)).alias("pred_n"))

    def div(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))

    t = t.select("c", "support", div(F.col("tp"), F.col("pred_n")).alias("precision"),
                 div(F.col("tp"), F.col("support")).alias("recall"))
    t = t.withColumn("f1", div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    rows = t.select(F.col("c").cast("string").alias("class"), "precision", "recall", "f1", F.col("support").cast("long"))
    tot = cm.agg(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"), F.sum("n").alias("n"))
    micro_acc = div(F.col("tp"), F.col("n"))
    micro = tot.select(F.lit("micro_avg").alias("class"), micro_acc.alias("precision"), micro_acc.alias("recall"),
                       micro_acc.alias("f1"), F.col("n").cast("long").alias("support"))
    macro = t.agg(F.lit("macro_avg").alias("class"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                  F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"))
    sw = F.sum("support")
    weighted = t.agg(F.lit("weighted_avg").alias("class"),
                     div(F.sum(F.col("precision") * F.col("support")), sw).alias("precision"),
                     div(F.sum(F.col("recall") * F.col("support")), sw).alias("recall"),
                     div(F.sum(F.col("f1") * F.col("support")), sw).alias("f1"), sw.cast("long").alias("support"))
    return rows.unionByName(micro).unionByName(macro).unionByName(weighted)


def _score_table(df: DataFrame, label: str | Column, score: str | Column) -> DataFrame:
    """One row per distinct score: positives and negatives at that score."""
    y, s = _c(label), _c(score)
    used = df.where(y.isNotNull() & s.isNotNull()).select(y.cast("int").alias("y"), s.cast("double").alias("score"))
    return used.groupBy("score").agg(F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("long").alias("pos"),
                                     F.sum(F.when(F.col("y") == 1, 0).otherwise(1)).cast("long").alias("neg"))


def roc_auc(df: DataFrame, label: str | Column, score: str | Column) -> DataFrame:
    """n_pos, n_neg and the probability that a positive outscores a negative, ties counting half."""
    table = _score_table(df, label, score)
    n_scores = table.count()
    cum = with_running_totals(table, ["score"], ["neg"], n_rows=n_scores)
    # negatives strictly below this score = running total before this row
    part = cum.select((F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("w"), "pos", "neg")
    out = part.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
                   F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
                   F.sum("w").alias("w"))
    return out.select("n_pos", "n_neg", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                              F.col("w") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def roc_auc_by_group(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """The AUC of scores from 0 to 1 within each value of a whole-number column: group, n_pos, n_neg and auc.

    All groups are ordered together, so one that holds most rows is spread like the rest.
    """
    table = df.where(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(group, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    place = table.withColumn("__at", F.col(group) + F.col("score"))
    cum = with_running_totals(place, ["__at", group, "score"], ["neg"])
    below = F.col("cum_neg") - 0.5 * F.col("neg")
    sums = cum.groupBy(group).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(F.col("pos") * below).alias("w"),
                                  F.min(F.col("cum_neg") - F.col("neg")).alias("earlier"))
    won = F.col("w") - F.col("n_pos").cast("double") * F.col("earlier")
    return sums.select(group, "n_pos", "n_neg", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), won / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def roc_curve(df: DataFrame, label: str | Column, score: str | Column, drop_intermediate: bool = True) -> DataFrame:
    """Points (threshold, fpr, tpr) for each distinct score from highest to lowest after a (NULL, 0, 0) start.

    With ``drop_intermediate`` a point other than those of the highest and lowest
    score is left out when the counts change by the same amounts into it as out of it.
    """
    table = _score_table(df, label, score)
    n_scores = table.count()
    idx = with_row_index(table, ["score"], descending=True, name="i", n_rows=n_scores)
    cum = with_running_totals(idx, ["score"], ["pos", "neg"], descending=True, n_rows=n_scores)
    totals = table.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    start = df.sparkSession.createDataFrame([(0, None, 0, 0, 0, 0)], "i long, score double, pos long, neg long, cum_pos long, cum_neg long")
    pts = start.unionByName(cum.select("i", "score", "pos", "neg", "cum_pos", "cum_neg"))
    if drop_intermediate:
        nxt = pts.select((F.col("i") - 1).alias("i"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
        pts = pts.join(nxt, "i", "left")
        keep = (F.col("i") <= 1) | (F.col("i") == n_scores) | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
        pts = pts.where(keep)
    # the totals table is a single row
    pts = pts.crossJoin(F.broadcast(totals))
    return pts.select(
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.col("i").alias("point"),
    )


def r2_score(df: DataFrame, label: str | Column, pred: str | Column) -> DataFrame:
    """n and 1 - SSE/SST over rows with both present; NULL when the label is constant or n is 0."""
    y, p = _c(label).cast("double"), _c(pred).cast("double")
    used = df.where(y.isNotNull() & p.isNotNull()).select(y.alias("y"), p.alias("p"))
    st = used.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"), F.var_pop("y").alias("vp"))
    return st.select("n", F.when((F.col("n") > 0) & (F.col("vp") > 0), 1.0 - F.col("sse") / (F.col("vp") * F.col("n"))).alias("r2"))


def within_tolerance(df: DataFrame, label: str | Column, pred: str | Column, n_std: float = 1.0) -> DataFrame:
    """n, the population deviation of the label, and how many predictions lie within n_std of it."""
    y, p = _c(label).cast("double"), _c(pred).cast("double")
    used = df.where(y.isNotNull() & p.isNotNull()).select(y.alias("y"), p.alias("p"))
    sd = used.agg(F.stddev_pop("y").alias("sd"))
    # one-row table of the deviation
    j = used.crossJoin(F.broadcast(sd))
    return j.groupBy().agg(F.count(F.lit(1)).alias("n"), F.first("sd").alias("sd"),
                           F.count_if(F.abs(F.col("p") - F.col("y")) <= F.lit(n_std) * F.col("sd")).alias("n_within")) \
        .select("n", F.when(F.col("n") > 0, F.col("sd")).alias("sd"), "n_within")


def gains(df: DataFrame, label: str, score: str, key: str) -> DataFrame:
    """Gains by tenths of the rows, highest score first and ties by ascending key; ``label`` is 0 or 1.

    Gives decile, n, n_subscribed (rows of label 1), their rate, the lift over
    the rate of all rows, and the share captured up to this decile; lift and
    captured are NULL without any row of label 1.  ``key`` is unique.
    """
    scored = df.select(F.col(key).alias("key"), F.col(label).alias("label"), (-F.col(score)).alias("order")).checkpoint()
    total = scored.count()
    placed = with_row_index(scored, ["order", "key"], name="place", n_rows=total)
    tenth = F.expr(f"(10 * place + {total} - 1) div {max(total, 1)}").cast("int")
    deciles = placed.groupBy(tenth.alias("decile")).agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("n_subscribed"))
    every = Window.partitionBy(F.lit(1))  # ten rows at most
    found, rate = F.sum("n_subscribed").over(every), F.col("n_subscribed") / F.col("n")
    so_far = F.sum("n_subscribed").over(every.orderBy("decile"))
    return deciles.select("decile", "n", "n_subscribed", rate.alias("rate"), F.when(found > 0, rate * F.sum("n").over(every) / found).alias("lift"),
                          F.when(found > 0, so_far / found).alias("captured"))
