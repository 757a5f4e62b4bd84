"""Evaluation metrics over scored tables, per group.

A scored table has group columns, the true label `y` (0/1), a probability `p` and a
predicted class `pred`.  Every metric is an aggregate per group (combinable), and the
curves work on the table of distinct scores with bucketed running sums, so a group
holding most rows is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import running_totals

EPS = 1e-7


def accuracy(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("y") == F.col("pred")).cast("double")).alias("accuracy"))


def model_loss(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean cross-entropy (probabilities clipped to [1e-7, 1 - 1e-7]) and squared error."""
    pc = F.least(F.greatest(F.col("p"), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col("y").cast("double")
    ce = -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))
    return scored.groupBy(*groups).agg(F.avg(ce).alias("log_loss"),
                                       F.avg((y - F.col("p")) ** 2).alias("squared_error"))


def _cells(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    y, pr = F.col("y"), F.col("pred")
    return scored.groupBy(*groups).agg(
        F.count_if((y == 0) & (pr == 0)).alias("tn"), F.count_if((y == 0) & (pr == 1)).alias("fp"),
        F.count_if((y == 1) & (pr == 0)).alias("fn"), F.count_if((y == 1) & (pr == 1)).alias("tp"))


def confusion_matrix(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Four rows per group, one per (actual, predicted), empty cells with n = 0."""
    c = _cells(scored, groups)
    cells = F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n"))))
    return c.select(*groups, cells.alias("c")).select(*groups, "c.actual", "c.predicted",
                                                      F.col("c.n").cast("bigint").alias("n"))


def _div0(a, b):
    return F.coalesce(F.when(b != 0, a.cast("double") / b), F.lit(0.0))


def classification_report(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Precision, recall, f1, support per class, accuracy, macro and weighted means (0/0 is 0)."""
    c = _cells(scored, groups)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1 = lambda p, r: F.coalesce(F.when((p + r) != 0, F.lit(2.0) * p * r / (p + r)), F.lit(0.0))
    s0, s1 = tn + fp, tp + fn
    stats = c.select(*groups, p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                     p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"), n.alias("n"),
                     _div0(tp + tn, n).alias("acc"))
    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1, S1, N = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1"), F.col("n")
    wavg = lambda a, b: _div0(a * S0 + b * S1, N)
    row = lambda label, p, r, f, s: F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                                             r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                                             s.cast("bigint").alias("support"))
    rows = F.explode(F.array(
        row("0", P0, R0, F0, S0), row("1", P1, R1, F1, S1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), N),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, N),
        row("weighted avg", wavg(P0, P1), wavg(R0, R1), wavg(F0, F1), N)))
    return stats.select(*groups, rows.alias("r")).select(*groups, "r.row_label", "r.precision", "r.recall",
                                                         "r.f1_score", "r.support")


def class_balance(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("y") == 1).alias("positives"),
        F.count_if(F.col("pred") == 1).alias("predicted_positives")
    ).withColumn("positive_share", F.col("positives") / F.col("samples"))


def _score_table(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group and distinct score: positives and negatives at or above that score."""
    d = scored.groupBy(*groups, "p").agg(F.count_if(F.col("y") == 1).alias("_pos"),
                                         F.count_if(F.col("y") == 0).alias("_neg"))
    d = d.withColumn("_sb", F.floor((F.lit(1.0) - F.col("p")) * 4096).cast("long"))
    return running_totals(d, list(groups), "_sb", [F.col("p").desc()],
                          {"tp": F.col("_pos"), "fp": F.col("_neg")}, group_totals=True)


def roc_curve(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(fpr, tpr) at every distinct score as threshold, plus the start point (null, 0, 0)."""
    t = _score_table(scored, groups)
    pts = t.select(*groups, F.col("p").alias("threshold"),
                   F.when(F.col("fp_total") > 0, F.col("fp") / F.col("fp_total")).alias("fpr"),
                   F.when(F.col("tp_total") > 0, F.col("tp") / F.col("tp_total")).alias("tpr"))
    start = scored.select(*groups).distinct().select(*groups, F.lit(None).cast("double").alias("threshold"),
                                                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def roc_auc(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Area under the ROC curve: P(positive scores above negative), ties counting half."""
    t = _score_table(scored, groups)
    above = F.col("tp") - F.col("_pos")
    part = F.col("_neg") * (above + F.lit(0.5) * F.col("_pos"))
    agg = t.groupBy(*groups).agg(F.sum(part).alias("_s"), F.max("tp_total").alias("_P"), F.max("fp_total").alias("_N"))
    return agg.select(*groups, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                      F.col("_s") / (F.col("_P") * F.col("_N"))).alias("auc"))


def pr_curve(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (null, 1, 0)."""
    t = _score_table(scored, groups)
    pts = t.select(*groups, F.col("p").alias("threshold"),
                   (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                   F.when(F.col("tp_total") > 0, F.col("tp") / F.col("tp_total")).alias("recall"))
    end = scored.select(*groups).distinct().select(*groups, F.lit(None).cast("double").alias("threshold"),
                                                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def regression_error(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    r = F.col(actual) - F.col(predicted)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(r * r)).alias("rmse"),
                  F.avg(r).alias("mean_residual"))


def r2_score(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """1 - residual sum of squares / total sum of squares (null when the actual is constant)."""
    r = F.col(actual) - F.col(predicted)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(r * r).alias("_ss"), F.var_pop(actual).alias("_v"))
    return agg.select("rows", F.when(F.col("_v") > 0, F.lit(1.0) - F.col("_ss") / (F.col("_v") * F.col("rows")))
                      .alias("r2"))
