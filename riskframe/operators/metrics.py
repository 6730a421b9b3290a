"""Binary-classification evaluation as Spark aggregates.

* Confusion counts and threshold metrics are one aggregate pass.
* ROC and precision-recall areas group rows by distinct score first (so
  heavy ties collapse before any shuffle) and get their running counts from
  ``running_totals``, which never puts a whole curve into one task.
* The approximate ROC area needs no sort at all: it merges per-class
  quantile sketches (``percentile_approx``) and integrates the two
  quantile functions, with an error of at most about 2 / grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ranking import running_totals
from riskframe.runtime import cut_lineage

_ONE = "_one_row_key"


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row of ``df``.
    The single row is broadcast; its size is one row by construction."""
    return df.withColumn(_ONE, F.lit(1)).join(F.broadcast(one_row.withColumn(_ONE, F.lit(1))), _ONE).drop(_ONE)


def confusion_counts(pred: DataFrame, label: str = "TARGET", prediction: str = "prediction") -> DataFrame:
    """One row: tp, tn, fp, fn.  An absent cell is 0."""
    y, p = F.col(label), F.col(prediction)
    return pred.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def threshold_columns() -> list[Column]:
    """Precision, recall, F1 and accuracy from tp, tn, fp, fn columns.
    Precision and recall are 0 when tp is 0; F1 is 0 when both are 0;
    accuracy is null for no rows."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    precision = F.when(tp == 0, F.lit(0.0)).otherwise(tp / (tp + fp))
    recall = F.when(tp == 0, F.lit(0.0)).otherwise(tp / (tp + fn))
    f1 = F.when((precision + recall) == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    accuracy = F.try_divide(tp + tn, tp + tn + fp + fn)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), accuracy.alias("accuracy")]


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and accuracy of a confusion-count row."""
    return counts.select(*threshold_columns())


def score_distribution(scored: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """Positive and negative row counts per group and distinct score."""
    y = F.col(label)
    return scored.groupBy(*group_cols, score).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg")
    )


def curve_areas(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Exact ROC and precision-recall areas per group, higher score meaning
    more likely positive, rows of equal score entering together.

    ROC: trapezoids from (0, 0) to (1, 1); null when P or N is 0.
    PR: trapezoids over recall, starting at recall 0 with the first
    threshold's precision (not average precision); null when P is 0.
    """
    group_cols = list(group_cols)
    dist = score_distribution(scored, group_cols, score, label)
    run = running_totals(dist, group_cols, [F.col(score).desc()], ["pos", "neg"], total_suffix="_all")
    tp, fp = F.col("pos_cum").cast("double"), F.col("neg_cum").cast("double")
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    tp_prev, fp_prev = tp - pos, fp - neg
    precision = tp / (tp + fp)
    prev_precision = F.when((tp_prev + fp_prev) == 0, precision).otherwise(tp_prev / (tp_prev + fp_prev))
    per_threshold = run.select(
        *group_cols,
        F.col("pos_all").alias("P"),
        F.col("neg_all").alias("N"),
        (neg * (2 * tp - pos)).alias("_roc_part"),
        (pos * (precision + prev_precision)).alias("_pr_part"),
    )
    agg = per_threshold.groupBy(*group_cols).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum("_roc_part").alias("_roc"),
        F.sum("_pr_part").alias("_pr"),
    )
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    areas = agg.select(
        *group_cols,
        F.when((P > 0) & (N > 0), F.col("_roc") / (2 * P * N)).alias("area_under_roc"),
        F.when(P > 0, F.col("_pr") / (2 * P)).alias("area_under_pr"),
    )
    if not group_cols:
        # An empty input still gives its one row of null areas.
        empty = scored.sparkSession.range(1).select(
            F.lit(None).cast("double").alias("area_under_roc"), F.lit(None).cast("double").alias("area_under_pr")
        )
        return empty.unionByName(areas).agg(
            F.max("area_under_roc").alias("area_under_roc"), F.max("area_under_pr").alias("area_under_pr")
        )
    return areas


def ranked_curve(
    scored: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    label: str = "label",
) -> DataFrame:
    """Per-row ROC steps in the given order (ties broken by the order keys):
    ``point`` 1..n, ``fpr`` = others so far / N and ``tpr`` = positives so
    far / P, null when the divisor is 0, plus P and N."""
    group_cols = list(group_cols)
    flagged = scored.withColumn("_is_pos", (F.col(label) == 1).cast("long")).withColumn(
        "_is_neg", (F.col(label) != 1).cast("long")
    )
    run = running_totals(flagged, group_cols, order_cols, ["_is_pos", "_is_neg"], position_col="point", total_suffix="_all")
    P, N = F.col("_is_pos_all").cast("double"), F.col("_is_neg_all").cast("double")
    return run.select(
        *group_cols,
        F.col("point").cast("long").alias("point"),
        F.when(N > 0, F.col("_is_neg_cum") / N).alias("fpr"),
        F.when(P > 0, F.col("_is_pos_cum") / P).alias("tpr"),
        (F.col("_is_neg") * F.col("_is_pos_cum")).alias("_area_part"),
        F.col("_is_pos_all").alias("P"),
        F.col("_is_neg_all").alias("N"),
    )


def recall_cutoffs(
    scored: DataFrame, group_cols: Sequence[str], percent: int = 90, score: str = "score", label: str = "label"
) -> DataFrame:
    """Per group the highest ``cutoff`` at which the rows scoring at least that
    much hold ``percent`` of the positives, with tp, fp, fn and tn there.
    Groups without a positive are absent; equal scores stay together."""
    dist = score_distribution(scored, group_cols, score, label)
    run = running_totals(dist, group_cols, [F.col(score).desc()], ["pos", "neg"], total_suffix="_all")
    enough = run.where((F.col("pos_all") > 0) & (100 * F.col("pos_cum") >= percent * F.col("pos_all")))
    best = enough.groupBy(*group_cols).agg(F.max_by(F.struct(score, "pos_cum", "neg_cum", "pos_all", "neg_all"), score).alias("at"))
    return best.select(
        *group_cols, F.col(f"at.{score}").alias("cutoff"), F.col("at.pos_cum").alias("tp"), F.col("at.neg_cum").alias("fp"),
        F.expr("at.pos_all - at.pos_cum").alias("fn"), F.expr("at.neg_all - at.neg_cum").alias("tn"),
    )


def approx_area_under_roc(
    scored: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "label",
    grid: int = 1000,
    accuracy: int = 20000,
) -> DataFrame:
    """ROC area per group from per-class quantile sketches.

    Each class's scores are summarised by ``grid`` mid-point quantiles
    (``percentile_approx``, merged map-side, no sort of the rows).  The area
    between the two discretised distributions, ties counting half, differs
    from the exact area by at most 2 / grid plus the sketch's rank error.
    Null when a class is absent.
    """
    group_cols = list(group_cols)
    probs = [(k + 0.5) / grid for k in range(grid)]
    y = F.when(F.col(label) == 1, F.lit(1)).otherwise(F.lit(0)).alias("_cls")
    sketches = (
        scored.select(*group_cols, F.col(score).alias("_s"), y)
        .groupBy(*group_cols, "_cls")
        .agg(F.percentile_approx("_s", probs, accuracy).alias("_q"))
    )
    atoms = sketches.select(*group_cols, "_cls", F.explode("_q").alias("_s"))
    weights = atoms.groupBy(*group_cols, "_s").agg(
        (F.count_if(F.col("_cls") == 1) / grid).alias("_pw"), (F.count_if(F.col("_cls") == 0) / grid).alias("_nw")
    )
    # At most 2 * grid atoms per group, so one task per group is bounded.
    w = Window.partitionBy(*group_cols).orderBy(F.col("_s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    parts = weights.select(*group_cols, "_pw", "_nw", F.sum("_pw").over(w).alias("_cum"))
    areas = parts.groupBy(*group_cols).agg(
        F.sum(F.col("_nw") * (2 * F.col("_cum") - F.col("_pw"))).alias("_a"),
        F.sum("_pw").alias("_tp"),
        F.sum("_nw").alias("_tn"),
    )
    return areas.select(
        *group_cols, F.when((F.col("_tp") > 0) & (F.col("_tn") > 0), F.col("_a") / 2).alias("area_under_roc")
    )


def evaluate_binary(
    pred: DataFrame, label: str = "TARGET", score: str = "score", prediction: str = "prediction"
) -> DataFrame:
    """One row with all nine numbers: tp, tn, fp, fn, precision, recall, f1,
    accuracy, area_under_roc, area_under_pr.  The predictions are computed
    once and stored, as both the counts and the areas read them."""
    pred = cut_lineage(pred.select(label, score, prediction))
    counts = confusion_counts(pred, label, prediction)
    with_rates = counts.select("tp", "tn", "fp", "fn", *threshold_columns())
    areas = curve_areas(pred.select(score, label), [], score, label)
    return attach_one_row(with_rates, areas)
