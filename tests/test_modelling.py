"""Neighbour search against brute force, repeatable splits and
undersampling, and held-out model quality on the labelled features."""

import numpy as np
from pyspark.sql import functions as F

from riskframe.operators import neighbours as NN
from riskframe.operators import sampling as S
from riskframe.plans import modelling
from riskframe.plans.feature_tables import training_features

COLS = ["a", "b", "c"]


def _points(spark, rows, id_name, extra=()):
    schema = f"{id_name} long, " + ", ".join(f"{c} double" for c in COLS) + "".join(f", {e} int" for e in extra)
    return spark.createDataFrame(rows, schema)


def _brute(queries, candidates, k=5):
    out = {}
    for qid, *q in queries:
        if any(v is None for v in q):
            continue
        d = sorted(
            (float(np.sqrt(sum((x - y) ** 2 for x, y in zip(q, c[1:4])))), c[0])
            for c in candidates if all(v is not None for v in c[1:4])
        )
        out[qid] = [(round(dist, 9), cid) for dist, cid in d[:k]]
    return out


def test_exact_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # Small integer grid: many equal distances and repeated vectors.
    cands = [(i, *map(float, rng.integers(0, 6, 3)), int(i % 3 == 0)) for i in range(400)]
    cands.append((1000, None, 1.0, 2.0, 1))
    cands += [(2000 + j, 1.0, 1.0, 1.0, 0) for j in range(30)]
    queries = [(i, *map(float, rng.integers(-1, 7, 3))) for i in range(60)]
    queries.append((999, 2.0, None, 1.0))
    cdf = _points(spark, cands, "neighbor_id", ["neighbor_label"])
    qdf = _points(spark, queries, "query_id")
    found = NN.nearest_neighbours(qdf, cdf, COLS, leaf_rows=20, sample_rows=200)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((round(r.distance, 9), r.neighbor_id))
    assert got == _brute(queries, [c[:4] for c in cands])


def test_queries_of_one_leaf_are_shared_and_leave_few_pairs(spark, monkeypatch):
    """Points on a grid, so that many distances are equal."""
    monkeypatch.setattr(NN, "PART_ROWS", 20)
    monkeypatch.setattr(NN, "PAIRS_AT_ONCE", 500)
    points = [(i, i % 2, float(i % 12), float(i // 12)) for i in range(144)]
    candidates = spark.createDataFrame(points, "neighbor_id long, neighbor_label int, a double, b double").withColumn("_leaf", F.lit(0).cast("long"))
    queries = candidates.select(F.col("neighbor_id").alias("query_id"), "a", "b", "_leaf")
    found = NN.nearest_in_leaves(queries, candidates, ["a", "b"], 3).withColumn("task", F.spark_partition_id()).toPandas()
    assert len(found) == 3 * len(points) and found.task.nunique() > 1
    for i, _, a, b in points:
        want = sorted((np.sqrt((a - x) ** 2 + (b - y) ** 2), j, label) for j, label, x, y in points)[:3]
        own = found[found.query_id == i]
        assert sorted(zip(own.distance, own.neighbor_id, own.neighbor_label)) == want


def test_approximate_neighbours_are_never_closer_than_exact(spark):
    rng = np.random.default_rng(5)
    cands = [(i, *map(float, rng.normal(size=3)), int(i % 2)) for i in range(300)]
    queries = [(i, *map(float, rng.normal(size=3))) for i in range(40)]
    cdf = _points(spark, cands, "neighbor_id", ["neighbor_label"])
    qdf = _points(spark, queries, "query_id")
    exact = NN.nearest_neighbours(qdf, cdf, COLS, leaf_rows=30, sample_rows=300)
    approx = NN.nearest_neighbours(qdf, cdf, COLS, leaf_rows=30, sample_rows=300, exact=False)
    e = {(r.query_id, r.rank): r.distance for r in exact.collect()}
    a = {(r.query_id, r.rank): r.distance for r in approx.collect()}
    assert set(a) <= set(e)
    assert all(a[key] >= e[key] - 1e-12 for key in a)


def test_candidates_met_stay_level_as_they_grow():
    rng = np.random.default_rng(9)
    queries, met = rng.normal(size=(50, 3)), []
    for n in (4_000, 40_000):
        points = rng.normal(size=(n, 3))
        tree = NN.KdTree.build(points[: n // 5], n // 40).arrays()
        sizes = np.bincount(NN.leaf_of(tree, points), minlength=tree["leaf"].max() + 1)
        distances = np.sqrt(((queries[:, None] - points) ** 2).sum(axis=2))
        _, leaves = NN.near_leaves(tree, queries, np.sort(distances, axis=1)[:, 4])
        met.append(sizes[leaves].sum() / len(queries))
    assert met[1] < 1.5 * met[0] and met[1] < 1_000


def test_approximate_search_finds_k_from_thin_leaves(spark):
    rng = np.random.default_rng(13)
    cands = [(i, *map(float, rng.normal(size=3)), 0) for i in range(60)]
    queries = [(i, *map(float, 3 * rng.normal(size=3))) for i in range(30)]
    cdf, qdf = _points(spark, cands, "neighbor_id", ["neighbor_label"]), _points(spark, queries, "query_id")
    found = NN.nearest_neighbours(qdf, cdf, COLS, leaf_rows=3, exact=False).groupBy("query_id").count().collect()
    assert len(found) == 30 and all(r["count"] == 5 for r in found)
    few = NN.nearest_neighbours(qdf, cdf.where("neighbor_id < 4"), COLS, leaf_rows=1).groupBy("query_id").count().collect()
    assert len(few) == 30 and all(r["count"] == 4 for r in few)


def test_split_and_undersample_are_repeatable_and_whole(spark, sf001):
    features = training_features(spark, sf001)
    n = features.count()
    flagged = S.rebalance(features, "SK_ID_CURR", 0.6)
    rows = {(r.SK_ID_CURR, r.side, r.kept) for r in flagged.select("SK_ID_CURR", "side", "kept").collect()}
    again = {(r.SK_ID_CURR, r.side, r.kept) for r in S.rebalance(features, "SK_ID_CURR", 0.6)
             .select("SK_ID_CURR", "side", "kept").collect()}
    assert rows == again
    assert len(rows) == n
    train = flagged.where("side = 'train'")
    ones = train.where("TARGET = 1")
    assert ones.where(~F.col("kept")).count() == 0
    test = flagged.where("side = 'test'")
    assert test.where(~F.col("kept")).count() == 0


def test_forest_beats_majority_guess_on_held_out_rows(spark, sf001):
    predictions = modelling.train_random_forest(spark, sf001)
    rows = predictions.select("TARGET", "prediction", "score").collect()
    assert rows
    assert {r.prediction for r in rows} <= {0, 1}
    # Held-out ranking quality: positives score above negatives more often than not.
    pos = [r.score for r in rows if r.TARGET == 1]
    neg = [r.score for r in rows if r.TARGET == 0]
    if pos and neg:
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert wins / (len(pos) * len(neg)) > 0.5


def test_draws_match_sql(spark, sf001, odd):
    from riskframe.plans import credit_history
    from tests.oracle import assert_matches

    for d in (sf001, odd):
        assert_matches(modelling.sample_rows(spark, d), d, modelling.SAMPLE_ROWS_SQL)
        assert_matches(modelling.train_test_split(spark, d), d, modelling.TRAIN_TEST_SPLIT_SQL)
        assert_matches(modelling.undersample_training(spark, d), d, modelling.UNDERSAMPLE_TRAINING_SQL)
        assert_matches(modelling.undersample_audit(spark, d), d, modelling.UNDERSAMPLE_AUDIT_SQL)
        assert_matches(modelling.rebalance_training_set(spark, d), d, modelling.REBALANCE_TRAINING_SET_SQL)
        assert_matches(credit_history.sample_applicants_with_history(spark, d), d,
                       credit_history.SAMPLE_APPLICANTS_WITH_HISTORY_SQL)


def test_knn_jobs_match_brute_force_sql(spark, sf001, odd):
    from riskframe.plans import neighbours
    from tests.oracle import assert_matches

    for d in (sf001, odd):
        assert_matches(neighbours.knn_classify(spark, d), d, neighbours.KNN_CLASSIFY_SQL)
        assert_matches(neighbours.knn_score_applications(spark, d), d, neighbours.KNN_SCORE_APPLICATIONS_SQL)


def test_tuning_and_comparison_report_every_candidate(spark, sf001):
    tuned = modelling.tune_majority_share(spark, sf001).collect()
    assert len(tuned) == len(modelling.SHARES_TO_TUNE)
    assert sum(r.best for r in tuned) == 1
    best = max(tuned, key=lambda r: (r.area_under_roc if r.area_under_roc is not None else -1.0))
    assert [r for r in tuned if r.best][0].area_under_roc == best.area_under_roc
    compared = {r.model: r for r in modelling.compare_models(spark, sf001).collect()}
    assert set(compared) == {"decision_tree", "random_forest", "linear_svm", "naive_bayes", "knn_classify"}
    for r in compared.values():
        assert r.status == "ok", r.error
        assert r.tp + r.tn + r.fp + r.fn > 0


def test_metrics_of_one_model(spark, sf001):
    """The counts cover every held-out row, whichever model is named."""
    features = training_features(spark, sf001, with_count=True)
    _, test = modelling.model_sides(features, None, modelling.SEVEN_FEATURES)
    for model in ("random_forest", "decision_tree"):
        (row,) = modelling.model_metrics(spark, sf001, model).collect()
        assert row.tp + row.tn + row.fp + row.fn == test.count() > 0
        assert row.accuracy == (row.tp + row.tn) / test.count()
        assert 0 <= row.area_under_roc <= 1 and 0 <= row.area_under_pr <= 1
