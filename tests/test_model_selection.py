import numpy as np
import pytest

from riskframe.operators.features import COMPACT_FEATURES, complete_rows
from riskframe.operators.oversampling import oversample
from riskframe.plans.feature_tables import training_features
from riskframe.plans.model_selection import compare_feature_sets, cross_validate_forest, oversample_minority

KEY = "SK_ID_CURR"


def test_new_rows_lie_between_nearest_late_payers(spark, sf001, tmp_path):
    new = oversample_minority(spark, sf001, str(tmp_path)).toPandas()
    rows = complete_rows(training_features(spark, sf001)).toPandas()
    late = rows[rows.TARGET == 1].set_index(KEY).sort_index()
    assert len(new) == len(rows) - 2 * len(late) > 0
    number = new.groupby("base_id").copy.agg(["size", "max"])
    assert (number["size"] == number["max"]).all() and np.ptp(number["size"]) <= 1 and len(number) == len(late)
    x = late[list(COMPACT_FEATURES)].astype(float)
    for r in new.itertuples():
        base, other = x.loc[r.base_id].to_numpy(), x.loc[r.neighbor_id].to_numpy()
        assert np.allclose([getattr(r, c) for c in COMPACT_FEATURES], base + r.weight * (other - base))
        distance = np.sqrt(((x - base) ** 2).sum(axis=1)).drop(r.base_id)
        assert r.neighbor_id in distance.sort_values(kind="stable").index[:5]
    assert abs(new.weight.mean() - 0.5) < 4 / np.sqrt(12 * len(new))
    assert sorted(map(tuple, new.itertuples(index=False))) == sorted(map(tuple, oversample_minority(spark, sf001).collect()))
    balanced = spark.read.parquet(f"{tmp_path}/balanced").groupBy("TARGET").count().collect()
    assert {r[0]: r[1] for r in balanced} == {0: len(rows) - len(late), 1: len(rows) - len(late)}


@pytest.mark.parametrize("zeros, ones, want", [(9, 1, 0), (3, 3, 0), (0, 2, 0), (8, 3, 5), (0, 0, 0)])
def test_few_rows(spark, zeros, ones, want):
    # Two of the late payers are equal.
    rows = [(i, int(i < ones), float(min(i, 1))) for i in range(zeros + ones)]
    made = oversample(spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x double"), ["x"]).collect()
    assert len(made) == want and all(r.base_id != r.neighbor_id for r in made)


def test_folds_hold_every_row_once(spark, sf001):
    rows = complete_rows(training_features(spark, sf001)).toPandas()
    result = cross_validate_forest(spark, sf001, trees=(3, 5), depths=(2,)).toPandas()
    for _, own in result.groupby("num_trees"):
        assert sorted(own.fold) == [1, 2, 3, 4, 5] and own.best.nunique() == 1
        assert own.test_rows.sum() == len(rows) and own.positives.sum() == rows.TARGET.sum()
        assert own.mean_area.iloc[0] == pytest.approx(own.area_under_roc.mean())
    best = result[result.best]
    assert best.num_trees.nunique() == 1 and best.mean_area.iloc[0] == result.mean_area.max()


def test_feature_sets_share_test_rows(spark, sf001):
    result = compare_feature_sets(spark, sf001).toPandas().set_index("feature_set")
    assert result.feature_count.loc[["compact", "wide"]].tolist() == [6, 22] and result.best.sum() == 1
    assert (result.tp + result.fn).nunique() == (result.tn + result.fp).nunique() == 1
