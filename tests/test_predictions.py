"""Predictions of the models that write files or have a closed form."""

import math
from collections import Counter

import pytest

from riskframe.plans import modelling, neighbours, wide_features
from riskframe.plans.evaluation import roc_lists_from_saved_predictions
from riskframe.sources.reports import read_csv, write_csv
from riskframe.sources.roc_lists import save_predictions


def test_every_unlabelled_applicant_is_delivered_once(spark, sf001, tmp_path):
    ids = sorted(r[0] for r in spark.read.parquet(f"{sf001}/application_test.parquet").select("SK_ID_CURR").collect())
    rows = modelling.score_unlabelled_csv(spark, sf001, str(tmp_path / "csv")).collect()
    assert sorted(r.SK_ID_CURR for r in rows) == ids and {r.TARGET for r in rows} <= {0, 1}
    lines = [x for part in (tmp_path / "csv").glob("*.csv") for x in part.read_text().splitlines()]
    assert {x for x in lines if "SK" in x} == {"SK_ID_CURR,TARGET"}
    assert sorted(x for x in lines if "SK" not in x) == sorted(f"{r.SK_ID_CURR},{r.TARGET}" for r in rows)
    assert sorted(map(tuple, modelling.batch_score_applications(spark, sf001).collect())) == sorted(map(tuple, rows))


def test_a_file_that_differs_is_refused(spark, tmp_path):
    made = spark.createDataFrame([(1, 0), (2, 1)], modelling.PREDICTED)
    write_csv(made.limit(1), str(tmp_path / "short"))
    with pytest.raises(RuntimeError, match="differs"):
        modelling.delivered(made, read_csv(spark, str(tmp_path / "short"), modelling.PREDICTED))


def test_roc_lists_hold_what_was_saved(spark, tmp_path):
    rows = [(2**53 + 1, 1, -1.5e-7, 0), (7, 0, 0.1 + 0.2, 1), (8, 1, -0.0, 0)]
    save_predictions(spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, score double, prediction int"), str(tmp_path / "a.csv"))
    save_predictions(spark.createDataFrame(rows[1:2], "SK_ID_CURR long, TARGET int, score double, prediction int"), str(tmp_path / "b.csv"))
    got = roc_lists_from_saved_predictions(spark, {"one": str(tmp_path / "a.csv"), "two": str(tmp_path / "b.csv")}, str(tmp_path / "lists"))
    want = [("one", str(i), score, y == 1) for i, y, score, _ in rows] + [("two", "7", 0.1 + 0.2, False)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_naive_bayes_equals_its_closed_form(spark, sf001):
    """Smoothed shares of each occupation in both classes, from the training side."""
    from riskframe.operators import sampling

    wide = wide_features.build_wide_features(spark, sf001).select("SK_ID_CURR", "TARGET", "OCCUPATION_TYPE_vec")
    rows = sampling.rebalance(wide, "SK_ID_CURR", wide_features.NB_SHARE, weights=(0.7, 0.3)).collect()
    train = [r for r in rows if r.side == "train" and r.kept]
    width, classes = len(rows[0].OCCUPATION_TYPE_vec), Counter(r.TARGET for r in train)
    seen = Counter((r.TARGET, r.OCCUPATION_TYPE_vec.index(1.0)) for r in train if 1.0 in r.OCCUPATION_TYPE_vec)

    def chance(vector):
        size = {}
        for y in (0, 1):
            total = sum(n for (label, _), n in seen.items() if label == y)
            size[y] = math.log(classes[y] + 1) - math.log(len(train) + 2)
            size[y] += sum(math.log((seen[y, i] + 1) / (total + width)) for i, v in enumerate(vector) if v)
        return 1 / (1 + math.exp(size[0] - size[1]))

    want = {r.SK_ID_CURR: chance(r.OCCUPATION_TYPE_vec) for r in rows if r.side == "test"}
    got = {r.SK_ID_CURR: r.score for r in wide_features.train_naive_bayes(spark, sf001).collect()}
    assert got == pytest.approx(want, abs=1e-9)


def test_a_failing_model_leaves_the_others(spark, sf001, monkeypatch):
    def fail(*args):
        raise ValueError("made to fail")

    monkeypatch.setattr(neighbours, "knn_predictions", fail)
    rows = {r.model: r for r in modelling.compare_models(spark, sf001).collect()}
    failed = rows.pop("knn_classify")
    assert (failed.status, failed.error, failed.tp, failed.area_under_roc) == ("failed", "made to fail", None, None)
    assert len(rows) == 4 and {r.status for r in rows.values()} == {"ok"}
    assert len({(r.tp + r.fn, r.tn + r.fp) for r in rows.values()}) == 1
