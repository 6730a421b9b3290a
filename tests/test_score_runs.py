import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics as M
from riskframe.plans import score_runs as SR
from tests.oracle import assert_matches, rows_of


@pytest.mark.parametrize("job,sql", [
    (SR.parse_score_files, SR.PARSE_SCORE_FILES_SQL),
    (SR.parse_positive_ids, SR.PARSE_POSITIVE_IDS_SQL),
    (SR.mark_positives, SR.MARK_POSITIVES_SQL),
    (SR.area_under_roc, SR.AREA_UNDER_ROC_SQL),
    (SR.area_under_pr, SR.AREA_UNDER_PR_SQL),
    (SR.roc_curve_points, SR.ROC_CURVE_POINTS_SQL),
    (SR.evaluate_score_runs, SR.EVALUATE_SCORE_RUNS_SQL),
])
def test_score_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_matches(job(spark, d), d, sql)


def test_approx_area_within_tolerance(spark, sf001, odd):
    for d in (sf001, odd):
        exact = {r.file_name: r.area_under_roc for r in SR.area_under_roc(spark, d).collect()}
        approx = {r.file_name: r.area_under_roc for r in SR.approx_area_under_roc(spark, d).collect()}
        assert exact.keys() == approx.keys()
        for k, v in exact.items():
            if v is None:
                assert approx[k] is None
            else:
                assert abs(approx[k] - v) <= 0.01


def _pairs_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    total = 0.0
    for p in pos:
        for n in neg:
            total += 1.0 if p > n else 0.5 if p == n else 0.0
    return total / (len(pos) * len(neg))


def test_curve_areas_against_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(float(rnd.choice([0.1, 0.2, 0.2, 0.3, 0.5, 0.9])), int(rnd.random() < 0.3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, label int").repartition(5)
    got = M.curve_areas(df, [], "score", "label").collect()[0]
    assert got.area_under_roc == pytest.approx(_pairs_auc(rows), abs=1e-12)
    # Reversing the scores gives 1 - area.
    rev = M.curve_areas(df.withColumn("score", -F.col("score")), [], "score", "label").collect()[0]
    assert rev.area_under_roc == pytest.approx(1 - got.area_under_roc, abs=1e-12)


def test_areas_all_tied_and_one_class(spark):
    tied = spark.createDataFrame([(0.4, 1), (0.4, 0), (0.4, 0), (0.4, 1)], "score double, label int")
    r = M.curve_areas(tied, [], "score", "label").collect()[0]
    assert r.area_under_roc == pytest.approx(0.5)
    one = spark.createDataFrame([(0.4, 1), (0.3, 1)], "score double, label int")
    r = M.curve_areas(one, [], "score", "label").collect()[0]
    assert r.area_under_roc is None and r.area_under_pr == pytest.approx(1.0)
    empty = spark.createDataFrame([], "score double, label int")
    r = M.curve_areas(empty, [], "score", "label").collect()
    assert len(r) == 1 and r[0].area_under_roc is None


def test_areas_equal_mllib(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    import random

    rnd = random.Random(3)
    rows = [(rnd.random(), float(rnd.random() < 0.2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "score double, label double")
    ours = M.curve_areas(df, [], "score", "label").collect()[0]
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert ours.area_under_roc == pytest.approx(ev.setMetricName("areaUnderROC").evaluate(df), abs=1e-9)
    assert ours.area_under_pr == pytest.approx(ev.setMetricName("areaUnderPR").evaluate(df), abs=1e-9)


def test_ascending_curve_golden(spark):
    # Labels by ascending score give an area of 60/77 under the per-row curve.
    labels = [1, 1, 0, 1, 0, 1, 1, 0, 0, 1, 0, 0, 0, 0, 1, 0, 0, 0]
    df = spark.createDataFrame([("f", i, float(i), y) for i, y in enumerate(labels)],
                               "file_name string, line_no int, score double, label int")
    pts = M.ranked_curve(df, ["file_name"], [F.col("score").asc(), F.col("line_no").asc()], "label")
    area = pts.agg(F.sum("_area_part").alias("a")).collect()[0].a / (7 * 11)
    assert area == pytest.approx(60 / 77)
    assert pts.count() == 18
