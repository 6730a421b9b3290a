"""k-nearest-neighbour classification of applicants on the six compact
features (unscaled Euclidean distance, k = 5)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import neighbours as NN
from riskframe.operators import sampling as S
from riskframe.operators.features import COMPACT_FEATURES, LABEL
from riskframe.operators.history import KEY
from riskframe.plans.feature_tables import scoring_features
from riskframe.plans.modelling import stored_features
from riskframe.plans.sqlparts import compact_features_sql, uniform

FEATURES = list(COMPACT_FEATURES)


def _candidates(features: DataFrame) -> DataFrame:
    return features.select(
        F.col(KEY).alias("neighbor_id"), F.col(LABEL).cast("int").alias("neighbor_label"), *FEATURES
    )


def _queries(features: DataFrame) -> DataFrame:
    return features.select(F.col(KEY).alias("query_id"), *FEATURES)


def classify_held_out(features: DataFrame, exact: bool = True) -> DataFrame:
    """Neighbours, score and prediction of each query-side row of an 80/20
    split, with every other row as a candidate."""
    sided = S.split(features, KEY)
    queries = sided.where(F.col("side") == "test")
    train = sided.where(F.col("side") == "train")
    found = NN.nearest_neighbours(_queries(queries), _candidates(train), FEATURES, exact=exact)
    labels = queries.select(F.col(KEY).alias("query_id"), F.col(LABEL).cast("int").alias("query_label"))
    return NN.vote(found).join(labels, "query_id").select(
        "query_id", "rank", "neighbor_id", "distance", "neighbor_label", "query_label", "score", "prediction"
    )


def _knn_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    squares = " + ".join(f"(q.{c} - c.{c}) * (q.{c} - c.{c})" for c in FEATURES)
    return f"""
WITH s AS (
  SELECT *, CASE WHEN {uniform(S.SPLIT_SALT, 'SK_ID_CURR')} < 0.8 THEN 'train' ELSE 'test' END AS side
  FROM ({compact_features_sql()})
),
q AS (SELECT * FROM s WHERE side = 'test' AND {complete}),
c AS (SELECT * FROM s WHERE side = 'train' AND {complete}),
p AS (
  SELECT q.SK_ID_CURR AS query_id, c.SK_ID_CURR AS neighbor_id, CAST(c.TARGET AS INTEGER) AS neighbor_label,
         CAST(q.TARGET AS INTEGER) AS query_label, sqrt({squares}) AS distance
  FROM q CROSS JOIN c
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM p),
k AS (SELECT *, AVG(CAST(neighbor_label AS DOUBLE)) OVER (PARTITION BY query_id) AS score FROM r WHERE rank <= 5)
SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance, neighbor_label, query_label, score,
       CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM k
"""


def _knn_score_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    squares = " + ".join(f"(q.{c} - c.{c}) * (q.{c} - c.{c})" for c in FEATURES)
    return f"""
WITH q AS (SELECT * FROM ({compact_features_sql('application_test', labelled=False)}) WHERE {complete}),
c AS (SELECT * FROM ({compact_features_sql()}) WHERE {complete}),
p AS (
  SELECT q.SK_ID_CURR AS query_id, c.SK_ID_CURR AS neighbor_id, CAST(c.TARGET AS INTEGER) AS neighbor_label,
         sqrt({squares}) AS distance
  FROM q CROSS JOIN c
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM p),
k AS (SELECT *, AVG(CAST(neighbor_label AS DOUBLE)) OVER (PARTITION BY query_id) AS score FROM r WHERE rank <= 5)
SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance, neighbor_label, score,
       CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM k
"""


# Brute force over every query and candidate pair: statements of the
# results for small tables, not a way to compute them.
KNN_CLASSIFY_SQL = _knn_sql()
KNN_SCORE_APPLICATIONS_SQL = _knn_score_sql()


def knn_predictions(spark: SparkSession, features: DataFrame) -> DataFrame:
    """One (SK_ID_CURR, TARGET, score, prediction) row per held-out query."""
    found = classify_held_out(features)
    return found.where(F.col("rank") == 1).select(
        F.col("query_id").alias(KEY), F.col("query_label").alias(LABEL), "score", "prediction"
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest training applicants of every held-out applicant,
    with the neighbour vote as score and prediction."""
    return classify_held_out(stored_features(spark, data_dir, "knn_classify"))


def approx_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``knn_classify`` but each query searches only its own k-d leaf:
    one bounded comparison per query instead of the exact second pass."""
    return classify_held_out(stored_features(spark, data_dir, "approx_knn_classify"), exact=False)


def knn_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled applicant with history by the labels of its
    five nearest labelled applicants."""
    candidates = _candidates(stored_features(spark, data_dir, "knn_score_applications"))
    queries = _queries(scoring_features(spark, data_dir))
    found = NN.nearest_neighbours(queries, candidates, FEATURES)
    return NN.vote(found).select(
        "query_id", "rank", "neighbor_id", "distance", "neighbor_label", "score", "prediction"
    )
