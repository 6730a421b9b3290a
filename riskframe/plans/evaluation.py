"""Evaluation jobs on a fixed rule-based scorer over the labelled features.

The scorer needs no fitted model: score = (1 - EXT_SOURCE_2) *
(1 - EXT_SOURCE_3) and prediction = score >= 0.25.  It exercises the metric
code on real feature rows and gives a repeatable baseline that any model
should beat.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics as M
from riskframe.plans.feature_tables import training_features
from riskframe.plans.sqlparts import compact_features_sql
from riskframe.runtime import output_dir
from riskframe.sources.roc_lists import read_predictions, read_roc_lists, write_roc_lists

RULE_THRESHOLD = 0.25


def rule_predictions(features: DataFrame) -> DataFrame:
    """(SK_ID_CURR, TARGET, score, prediction) of the rule-based scorer."""
    score = (1 - F.col("EXT_SOURCE_2")) * (1 - F.col("EXT_SOURCE_3"))
    return features.select(
        "SK_ID_CURR",
        "TARGET",
        score.alias("score"),
        F.when(score >= RULE_THRESHOLD, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_predictions(training_features(spark, data_dir))


_PRED_SQL = (
    "pred AS (SELECT SK_ID_CURR, TARGET, (1 - EXT_SOURCE_2) * (1 - EXT_SOURCE_3) AS score, "
    "CASE WHEN (1 - EXT_SOURCE_2) * (1 - EXT_SOURCE_3) >= 0.25 THEN 1 ELSE 0 END AS prediction FROM ("
    + compact_features_sql()
    + "))"
)

_COUNTS_SQL = (
    "counts AS (SELECT CAST(COUNT(*) FILTER (WHERE TARGET = 1 AND prediction = 1) AS BIGINT) AS tp, "
    "CAST(COUNT(*) FILTER (WHERE TARGET = 0 AND prediction = 0) AS BIGINT) AS tn, "
    "CAST(COUNT(*) FILTER (WHERE TARGET = 0 AND prediction = 1) AS BIGINT) AS fp, "
    "CAST(COUNT(*) FILTER (WHERE TARGET = 1 AND prediction = 0) AS BIGINT) AS fn FROM pred), "
    "rates AS (SELECT *, CASE WHEN tp = 0 THEN 0.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS precision, "
    "CASE WHEN tp = 0 THEN 0.0 ELSE tp / CAST(tp + fn AS DOUBLE) END AS recall, "
    "(tp + tn) / NULLIF(CAST(tp + tn + fp + fn AS DOUBLE), 0) AS accuracy FROM counts), "
    "metrics AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 "
    "ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM rates)"
)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, tn, fp and fn of the rule-based scorer."""
    return M.confusion_counts(_predictions(spark, data_dir))


CONFUSION_COUNTS_SQL = f"WITH {_PRED_SQL}, {_COUNTS_SQL} SELECT tp, tn, fp, fn FROM counts"


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision, recall, F1 and accuracy of the scorer."""
    return M.threshold_metrics(M.confusion_counts(_predictions(spark, data_dir)))


THRESHOLD_METRICS_SQL = f"WITH {_PRED_SQL}, {_COUNTS_SQL} SELECT precision, recall, f1, accuracy FROM metrics"


def evaluate_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine evaluation numbers of the scorer in one row."""
    return M.evaluate_binary(_predictions(spark, data_dir))


EVALUATE_BINARY_SQL = f"""
WITH {_PRED_SQL}, {_COUNTS_SQL},
dist AS (SELECT score, SUM(TARGET) AS pos, SUM(1 - TARGET) AS neg FROM pred GROUP BY score),
run AS (SELECT *, SUM(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp_c,
               SUM(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp_c FROM dist),
tot AS (SELECT SUM(TARGET) AS P, SUM(1 - TARGET) AS N FROM pred),
areas AS (
  SELECT CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM(neg * (2.0 * tp_c - pos)) / (2.0 * MAX(P) * MAX(N)) END AS area_under_roc,
         CASE WHEN MAX(P) > 0 THEN SUM(pos * (tp_c / (tp_c + fp_c) + CASE WHEN tp_c - pos + fp_c - neg = 0
              THEN tp_c / (tp_c + fp_c) ELSE (tp_c - pos) / (tp_c - pos + fp_c - neg) END)) / (2.0 * MAX(P)) END AS area_under_pr
  FROM run, tot
)
SELECT tp, tn, fp, fn, precision, recall, f1, accuracy, area_under_roc, area_under_pr FROM metrics, areas
"""


def export_roc_inputs(spark: SparkSession, data_dir: str, method: str = "rule_score") -> DataFrame:
    """Write the scorer's positive ids and its score file as text lists, then
    read both back through the score-file parsers."""
    out = output_dir(spark, "export_roc_inputs")
    scored = _predictions(spark, data_dir).select(
        F.col("SK_ID_CURR").cast("string").alias("id"), "score", (F.col("TARGET") == 1).alias("positive")
    )
    write_roc_lists(scored, out, method)
    return read_roc_lists(spark, out).drop("method")


def roc_lists_from_saved_predictions(spark: SparkSession, saved: Mapping[str, str], out: str | None = None) -> DataFrame:
    """(model, id, score, positive) of predictions saved as header CSV, given
    as the path of each model's file.

    ``<out>/<model>``, a new folder, gets the model's score list and list of
    positive ids; the result is what these hold when read back."""
    out = out or output_dir(spark, "roc_lists")
    result = None
    for model, path in saved.items():
        write_roc_lists(read_predictions(spark, path), f"{out}/{model}", model)
        rows = read_roc_lists(spark, f"{out}/{model}").withColumnRenamed("method", "model")
        result = rows if result is None else result.unionByName(rows)
    return result


EXPORT_ROC_INPUTS_SQL = (
    f"WITH {_PRED_SQL} SELECT CAST(SK_ID_CURR AS VARCHAR) AS id, score, TARGET = 1 AS positive FROM pred"
)
