"""Binary classifiers on MLlib, fitted and applied as Spark jobs.

Every model here is an MLlib estimator, so training is distributed: tree
learners aggregate split statistics per partition and merge them, the
linear SVM aggregates gradients with ``treeAggregate``.  Scoring is a plain
``transform`` - a narrow, per-row projection that never shuffles.

``score`` is the model's estimate that the label is 1 (class-1 probability
for trees, forests and naive Bayes; the signed margin for the SVM);
``prediction`` is the predicted class as an int.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.features import COMPACT_FEATURES, LABEL

SEED = 42


def decision_tree(max_depth: int = 5, max_bins: int = 32) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, seed=SEED)


def random_forest(num_trees: int = 100, max_depth: int = 10) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=SEED)


def linear_svm(max_iter: int = 10, reg_param: float = 0.1) -> LinearSVC:
    return LinearSVC(maxIter=max_iter, regParam=reg_param)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(smoothing=smoothing, modelType="multinomial")


def assemble(df: DataFrame, columns: Sequence[str] = COMPACT_FEATURES, out: str = "features") -> DataFrame:
    """The listed scalar columns as one dense vector (rows with a null in
    them must be removed first)."""
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="error").transform(df)


def array_features(df: DataFrame, column: str, out: str = "features") -> DataFrame:
    """An array<double> column as an MLlib vector."""
    return df.withColumn(out, array_to_vector(F.col(column)))


def fit(estimator, train: DataFrame, label: str = LABEL):
    """Fit ``estimator`` on an assembled ``features`` column and the label."""
    data = train.select("features", F.col(label).cast("double").alias("label"))
    return estimator.copy().setFeaturesCol("features").setLabelCol("label").fit(data)


def score(model, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``score`` and int ``prediction``."""
    out = model.transform(rows)
    if "probability" in out.columns:
        s = vector_to_array(F.col("probability"))[1]
    else:
        s = vector_to_array(F.col("rawPrediction"))[1]
    return out.select(*keep, s.alias("score"), F.col("prediction").cast("int").alias("prediction"))
