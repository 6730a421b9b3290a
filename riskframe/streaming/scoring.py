"""Scoring applicants as they arrive, with a model trained once and saved."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import models as ML
from riskframe.operators import sampling as S
from riskframe.operators.features import COMPACT_FEATURES, SCORE_COLUMNS, compact_features, complete_rows
from riskframe.operators.history import KEY, OVERDUE
from riskframe.plans.modelling import FOREST_SHARE, stored_features
from riskframe.runtime import output_dir
from riskframe.sources.tables import read_table, table_path
from riskframe.streaming.keyed_counts import file_stream


def save_forest(spark: SparkSession, data_dir: str, path: str) -> None:
    """Train the random forest on all labelled applicants, undersampled to equal
    classes, and save it to the new folder ``path``."""
    rows = complete_rows(stored_features(spark, data_dir, "save_forest"))
    ML.fit(ML.random_forest(), ML.assemble(S.undersample(rows, KEY, FOREST_SHARE))).save(path)


def score_arrivals(
    spark: SparkSession, model: str, arrivals: str, history: DataFrame, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Score the applicants that have arrived under ``arrivals`` since the last
    call and return the whole table ``out``: id, features, score, prediction.

    Only the saved model is used.  ``checkpoint`` records which files are done
    and ``out`` which batches are whole, so a call after a stop goes on where
    the last one ended, and every applicant is scored once.  Applicants without
    credits elsewhere, or without a readable income, have 0 there."""
    forest = RandomForestClassificationModel.load(model)
    stream = file_stream(spark, arrivals, [KEY, *SCORE_COLUMNS, "AMT_CREDIT", "AMT_INCOME_TOTAL"], files_per_batch)
    features = compact_features(stream, history.select(KEY, "DAYS_CREDIT", OVERDUE), labelled=False, how="left", fill_missing_history=True)
    rows = ML.assemble(features.fillna(0.0, subset=list(COMPACT_FEATURES)))
    scored = ML.score(forest, rows, (KEY, *COMPACT_FEATURES)).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    scored.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out, "parquet").awaitTermination()
    return spark.read.schema(scored.schema).parquet(out)


def score_arriving_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then score the unlabelled applicants, read as
    a stream."""
    out = output_dir(spark, "score_arriving_applications")
    save_forest(spark, data_dir, f"{out}/model")
    history = read_table(spark, data_dir, "bureau")
    return score_arrivals(spark, f"{out}/model", table_path(data_dir, "application_test"), history, f"{out}/scores", f"{out}/checkpoint")
