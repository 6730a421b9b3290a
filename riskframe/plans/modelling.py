"""Sampling, splitting, rebalancing and classifier jobs on the labelled
applicant features.

The feature table is built once per job and written to the checkpoint
folder before any model sees it: MLlib learners pass over their input many
times, and a stored table both spares them the join and aggregation behind
it and survives a lost executor without recomputing that lineage.

Splits and undersampling draw from the applicant id (see
``operators.sampling``), so the same applicant always lands on the same
side and a rerun reproduces every model input exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators import metrics as M
from riskframe.operators import models as ML
from riskframe.operators import sampling as S
from riskframe.operators.features import COMPACT_FEATURES, LABEL, complete_rows, compact_features
from riskframe.operators.history import KEY
from riskframe.plans.feature_tables import _applications, _bureau, training_features
from riskframe.plans.sqlparts import compact_features_sql, uniform
from riskframe.runtime import output_dir
from riskframe.sources.reports import read_csv, write_csv
from riskframe.sources.tables import read_table

SEVEN_FEATURES = (*COMPACT_FEATURES, "previous_loans_count")
# Majority shares each runner undersamples its training side to.
TREE_SHARE = 0.55
FOREST_SHARE = 0.5
SVM_SHARE = 0.6
SHARES_TO_TUNE = (0.5, 0.55, 0.6, 0.65, None)
PREDICTION_COLUMNS = (KEY, LABEL)


def _stored(spark: SparkSession, df: DataFrame, job: str, name: str = "data") -> DataFrame:
    path = f"{output_dir(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_features(spark: SparkSession, data_dir: str, job: str, *, with_count: bool = False) -> DataFrame:
    """The labelled compact features, written once for the job."""
    return _stored(spark, training_features(spark, data_dir, with_count=with_count), job, "features")


# ----------------------------------------------------------------- sampling

def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A Bernoulli sample (without replacement) of the labelled applications,
    every column kept."""
    return S.bernoulli_sample(read_table(spark, data_dir, "application_train"), KEY, fraction)


SAMPLE_ROWS_SQL = f"SELECT * FROM application_train WHERE {uniform(S.SAMPLE_SALT, 'SK_ID_CURR')} < 0.1"


def train_test_split(spark: SparkSession, data_dir: str, weights=(0.8, 0.2)) -> DataFrame:
    """Each labelled feature row on side 'train' or 'test' by weight."""
    return S.split(training_features(spark, data_dir).select(KEY, LABEL), KEY, weights)


TRAIN_TEST_SPLIT_SQL = f"""
SELECT SK_ID_CURR, TARGET,
       CASE WHEN {uniform(S.SPLIT_SALT, 'SK_ID_CURR')} < 0.8 THEN 'train' ELSE 'test' END AS side
FROM ({compact_features_sql()})
"""


def undersample_training(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """Every TARGET-1 feature row and enough TARGET-0 rows for the majority
    to make up ``share`` of the result."""
    return S.undersample(training_features(spark, data_dir), KEY, share)


def _keep_fraction_sql(share: float) -> str:
    return f"LEAST(COALESCE(({share!r} * c.n1) / NULLIF({1.0 - share!r} * c.n0, 0), 1.0), 1.0)"


def _undersample_sql(share: float) -> str:
    keep = _keep_fraction_sql(share)
    return f"""
WITH f AS ({compact_features_sql()}),
c AS (SELECT CAST(COUNT(*) FILTER (WHERE TARGET = 0) AS DOUBLE) AS n0,
             CAST(COUNT(*) FILTER (WHERE TARGET = 1) AS DOUBLE) AS n1 FROM f)
SELECT f.EXT_SOURCE_1, f.EXT_SOURCE_2, f.EXT_SOURCE_3, f.late_loan_ratio, f.avg_DAYS_CREDIT,
       f.credit_over_income, f.TARGET, f.SK_ID_CURR
FROM f, c
WHERE f.TARGET = 1 OR (f.TARGET = 0 AND {uniform(S.UNDERSAMPLE_SALT, 'f.SK_ID_CURR')} < {keep})
"""


UNDERSAMPLE_TRAINING_SQL = _undersample_sql(0.8)


def undersample_audit(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """Class counts before and after ``undersample_training`` and the
    majority share reached."""
    features = stored_features(spark, data_dir, "undersample_audit")
    return S.audit(features, S.undersample(features, KEY, share))


UNDERSAMPLE_AUDIT_SQL = f"""
WITH b AS ({compact_features_sql()}), a AS ({_undersample_sql(0.8)})
SELECT CAST((SELECT COUNT(*) FROM b) AS BIGINT) AS total_before,
       CAST((SELECT COUNT(*) FROM b WHERE TARGET = 0) AS BIGINT) AS zeros_before,
       CAST((SELECT COUNT(*) FROM b WHERE TARGET = 1) AS BIGINT) AS ones_before,
       CAST((SELECT COUNT(*) FROM a) AS BIGINT) AS total_after,
       CAST((SELECT COUNT(*) FROM a WHERE TARGET = 0) AS BIGINT) AS zeros_after,
       CAST((SELECT COUNT(*) FROM a WHERE TARGET = 1) AS BIGINT) AS ones_after,
       ROUND((SELECT COUNT(*) FROM a WHERE TARGET = 0) * 100.0 / NULLIF((SELECT COUNT(*) FROM a), 0), 4)
         AS majority_pct_after
"""


def rebalance_training_set(spark: SparkSession, data_dir: str, share: float = TREE_SHARE) -> DataFrame:
    """80/20 split with the training side undersampled to ``share``.
    Writes the kept training rows, the test rows and the class counts
    before and after; returns every row with its side and kept flag."""
    features = stored_features(spark, data_dir, "rebalance_training_set")
    flagged = S.rebalance(features, KEY, share)
    out = output_dir(spark, "rebalance_training_set")
    flagged.write.mode("overwrite").partitionBy("side").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    train = rows.where((F.col("side") == "train") & F.col("kept")).drop("side", "kept")
    test = rows.where(F.col("side") == "test").drop("side", "kept")
    train.write.mode("overwrite").parquet(f"{out}/train")
    test.write.mode("overwrite").parquet(f"{out}/test")
    S.audit(rows.where(F.col("side") == "train"), train).write.mode("overwrite").json(f"{out}/class_counts")
    return rows.select(KEY, LABEL, "side", "kept")


REBALANCE_TRAINING_SET_SQL = f"""
WITH s AS (
  SELECT SK_ID_CURR, TARGET,
         CASE WHEN {uniform(S.SPLIT_SALT, 'SK_ID_CURR')} < 0.8 THEN 'train' ELSE 'test' END AS side
  FROM ({compact_features_sql()})
),
c AS (SELECT CAST(COUNT(*) FILTER (WHERE TARGET = 0) AS DOUBLE) AS n0,
             CAST(COUNT(*) FILTER (WHERE TARGET = 1) AS DOUBLE) AS n1 FROM s WHERE side = 'train')
SELECT s.SK_ID_CURR, s.TARGET, s.side,
       CASE WHEN s.side = 'test' THEN TRUE
            WHEN s.TARGET = 1 THEN TRUE
            WHEN s.TARGET = 0 THEN {uniform(S.UNDERSAMPLE_SALT, 's.SK_ID_CURR')} < {_keep_fraction_sql(TREE_SHARE)}
            ELSE FALSE END AS kept
FROM s, c
"""


# ------------------------------------------------------------------- models

def model_sides(features: DataFrame, share: float | None, columns=COMPACT_FEATURES) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of complete feature rows, assembled, with
    the training side undersampled to ``share``."""
    flagged = S.rebalance(complete_rows(features, columns), KEY, share)
    assembled = ML.assemble(flagged, columns)
    train = assembled.where((F.col("side") == "train") & F.col("kept"))
    test = assembled.where(F.col("side") == "test")
    return train, test


def fit_and_score(estimator, features: DataFrame, share: float | None, columns=COMPACT_FEATURES) -> DataFrame:
    """Fit on the rebalanced training side, score the test side."""
    train, test = model_sides(features, share, columns)
    return ML.score(ML.fit(estimator, train), test, PREDICTION_COLUMNS)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5, 32-bin decision tree on the six features; held-out
    predictions."""
    features = stored_features(spark, data_dir, "train_decision_tree")
    return fit_and_score(ML.decision_tree(), features, TREE_SHARE)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree, depth-10 random forest on the six features; held-out
    predictions."""
    features = stored_features(spark, data_dir, "train_random_forest")
    return fit_and_score(ML.random_forest(), features, FOREST_SHARE)


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (10 iterations, regularization 0.1) on the six features;
    the score is the margin, prediction 1 when it is above 0."""
    features = stored_features(spark, data_dir, "train_linear_svm")
    return fit_and_score(ML.linear_svm(), features, SVM_SHARE)


def train_forest_with_history_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest of ``train_random_forest`` with the outside-credit count
    as a seventh feature."""
    features = stored_features(spark, data_dir, "train_forest_with_history_count", with_count=True)
    return fit_and_score(ML.random_forest(), features, FOREST_SHARE, SEVEN_FEATURES)


def tune_majority_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decision tree for each undersampling share (and for none) on
    one fixed split and report held-out metrics; ``best`` marks the largest
    ROC area (ties: smaller share, no rebalancing last)."""
    features = stored_features(spark, data_dir, "tune_majority_share")
    parts = []
    for share in SHARES_TO_TUNE:
        pred = fit_and_score(ML.decision_tree(), features, share)
        parts.append(M.evaluate_binary(pred).select(F.lit(share).cast("double").alias("majority_share"), "*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    # Five rows: the window below ranks a handful of rows in one task.
    w = Window.orderBy(F.col("area_under_roc").desc_nulls_last(), F.col("majority_share").asc_nulls_last())
    return result.withColumn("best", F.row_number().over(w) == 1).select(
        "majority_share", "area_under_roc", "area_under_pr", "f1", "tp", "tn", "fp", "fn", "best"
    )


def model_runs(
    spark: SparkSession, data_dir: str, features: DataFrame, columns=COMPACT_FEATURES
) -> dict[str, Callable[[], DataFrame]]:
    """By model name, what fits it on complete feature rows and returns its
    held-out predictions.  Trees, forest and SVM use ``columns``; naive Bayes
    and the neighbour search have features of their own."""
    # Both modules use this one.
    from riskframe.plans import neighbours as NB
    from riskframe.plans import wide_features as W

    return {
        "decision_tree": lambda: fit_and_score(ML.decision_tree(), features, TREE_SHARE, columns),
        "random_forest": lambda: fit_and_score(ML.random_forest(), features, FOREST_SHARE, columns),
        "linear_svm": lambda: fit_and_score(ML.linear_svm(), features, SVM_SHARE, columns),
        "naive_bayes": lambda: W.naive_bayes_on_rows(spark, data_dir, features),
        "knn_classify": lambda: NB.knn_predictions(spark, features),
    }


def model_metrics(spark: SparkSession, data_dir: str, model: str = "random_forest") -> DataFrame:
    """One row with the held-out counts, rates and areas of one model, by its
    name in ``model_runs``, with the outside-credit count as a feature."""
    features = complete_rows(stored_features(spark, data_dir, "model_metrics", with_count=True), SEVEN_FEATURES)
    return M.evaluate_binary(model_runs(spark, data_dir, features, SEVEN_FEATURES)[model]())


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier on one shared 80/20 split of the complete feature
    rows, with its own undersampling share; one metrics row per model, and a
    'failed' row with the message when a model cannot be fitted."""
    features = complete_rows(stored_features(spark, data_dir, "compare_models"))
    runs = model_runs(spark, data_dir, features)
    rows = []
    for name, run in runs.items():
        try:
            metrics = M.evaluate_binary(run()).collect()[0].asDict()
            rows.append({"model": name, "status": "ok", "error": None, **metrics})
        except Exception as exc:  # a failed model is reported, the others still run
            rows.append({"model": name, "status": "failed", "error": str(exc) or type(exc).__name__})
    schema = (
        "model string, status string, error string, tp long, tn long, fp long, fn long, precision double, "
        "recall double, f1 double, accuracy double, area_under_roc double, area_under_pr double"
    )
    cols = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def unlabelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(SK_ID_CURR, TARGET): the class that the linear SVM, fitted on all
    labelled applicants (undersampled to 0.6), predicts for every unlabelled
    one.  Missing features are 0."""
    features = stored_features(spark, data_dir, "unlabelled_predictions")
    train = ML.assemble(S.undersample(complete_rows(features), KEY, SVM_SHARE))
    model = ML.fit(ML.linear_svm(), train)
    unlabelled = compact_features(
        _applications(spark, data_dir, "application_test"), _bureau(spark, data_dir),
        labelled=False, how="left", fill_missing_history=True,
    ).fillna(0.0, subset=list(COMPACT_FEATURES))
    return ML.score(model, ML.assemble(unlabelled), (KEY,)).select(KEY, F.col("prediction").alias(LABEL))


PREDICTED = f"{KEY} long, {LABEL} int"


def batch_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for every unlabelled applicant; writes a header CSV of
    SK_ID_CURR and TARGET."""
    out = output_dir(spark, "batch_score_applications")
    write_csv(unlabelled_predictions(spark, data_dir), f"{out}/predictions_csv")
    return read_csv(spark, f"{out}/predictions_csv", PREDICTED)


def score_unlabelled_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Deliver the predicted class of every unlabelled applicant as header CSV
    in ``out``, a new folder, and return what the files hold when read back.  A
    file that lacks a prediction or holds anything else stops the job."""
    made = _stored(spark, unlabelled_predictions(spark, data_dir), "score_unlabelled_csv", "predictions")
    out = out or f"{output_dir(spark, 'score_unlabelled_csv')}/predictions_csv"
    write_csv(made, out)
    return delivered(made, read_csv(spark, out, PREDICTED))


def delivered(made: DataFrame, back: DataFrame) -> DataFrame:
    """``back``, if it holds the same rows as ``made``, each as often."""
    both = made.withColumn("n", F.lit(1)).unionByName(back.withColumn("n", F.lit(-1)))
    different = both.groupBy(*made.columns).agg(F.sum("n").alias("n")).where("n != 0").limit(5).collect()
    if different:
        raise RuntimeError(f"the delivered file differs from the predictions, among others in {different}")
    return back
