import pytest

from riskframe.operators import metrics as M
from riskframe.plans import evaluation as EV
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (EV.confusion_counts, EV.CONFUSION_COUNTS_SQL),
    (EV.threshold_metrics, EV.THRESHOLD_METRICS_SQL),
    (EV.evaluate_binary, EV.EVALUATE_BINARY_SQL),
    (EV.export_roc_inputs, EV.EXPORT_ROC_INPUTS_SQL),
])
def test_evaluation_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_matches(job(spark, d), d, sql)


@pytest.mark.parametrize("tp,tn,fp,fn,p,r,f1,acc", [
    (2378, 35670, 13150, 1684, 0.153143, 0.585426, 0.242777, 0.719489),
    (10, 48970, 19, 4069, 0.344828, 0.002452, 0.004869, 0.922967),
    (2687, 32916, 15557, 1362, 0.147281, 0.663621, 0.241062, 0.677868),
])
def test_threshold_metrics_published_counts(spark, tp, tn, fp, fn, p, r, f1, acc):
    counts = spark.createDataFrame([(tp, tn, fp, fn)], "tp long, tn long, fp long, fn long")
    row = M.threshold_metrics(counts).collect()[0]
    assert round(row.precision, 6) == p and round(row.recall, 6) == r
    assert round(row.f1, 6) == f1 and round(row.accuracy, 6) == acc


def test_confusion_zero_tp_and_empty(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "TARGET int, prediction int")
    row = M.threshold_metrics(M.confusion_counts(pred)).collect()[0]
    assert row.precision == 0.0 and row.recall == 0.0 and row.f1 == 0.0
    empty = spark.createDataFrame([], "TARGET int, prediction int")
    row = M.threshold_metrics(M.confusion_counts(empty)).collect()[0]
    assert row.accuracy is None
