"""Saved predictions, and the two text lists that draw a ROC curve from them.

The score list has the method on its first line, then an id and a score per
line; the other list holds the ids of positives, one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import score_files as SF
from riskframe.sources.reports import read_csv, write_csv
from riskframe.sources.text_files import read_numbered_lines, write_lines

PREDICTIONS = "SK_ID_CURR long, TARGET int, score double, prediction int"


def save_predictions(predictions: DataFrame, path: str) -> None:
    """Scored applicants as header CSV."""
    write_csv(predictions.select(*[c.split(" ")[0] for c in PREDICTIONS.split(", ")]), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """(id, score, positive) of each saved prediction, ids as text."""
    saved = read_csv(spark, path, PREDICTIONS)
    return saved.select(F.col("SK_ID_CURR").cast("string").alias("id"), "score", (F.col("TARGET") == 1).alias("positive"))


def write_roc_lists(scored: DataFrame, path: str, method: str) -> None:
    """Write (id, score, positive) as ``<path>/scores`` and ``<path>/positives``."""
    write_lines(scored.where("positive").select("id"), f"{path}/positives", order_cols=["id"])
    header = scored.sparkSession.range(1).select(F.lit(0).alias("_k"), F.lit("").alias("id"), F.lit(method).alias("line"))
    body = scored.select(F.lit(1).alias("_k"), "id", F.concat_ws(" ", "id", F.col("score").cast("string")).alias("line"))
    write_lines(header.unionByName(body).select("line", "_k", "id"), f"{path}/scores", order_cols=["_k", "id"])


def read_roc_lists(spark: SparkSession, path: str) -> DataFrame:
    """(method, id, score, positive) from both lists."""
    run = F.lit(0).cast("long").alias("run_id")
    scores = read_numbered_lines(spark, f"{path}/scores").select(run, F.lit(path).alias("file_name"), "line_no", "line")
    positives = SF.positive_ids(read_numbered_lines(spark, f"{path}/positives").select(run, "line_no", "line"))
    marked = SF.mark_positives(SF.parse_score_lines(scores), positives)
    return marked.select("method", "id", "score", (F.col("label") == 1).alias("positive"))
