import numpy as np
import pytest

from riskframe.operators.correlation import label_correlations
from riskframe.operators.rollups import bureau_features, instalment_features
from riskframe.plans.all_tables import BUILD_ALL_TABLES_FEATURES_SQL, build_all_tables_features, rank_features_by_correlation
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(build_all_tables_features(spark, data_dir), data_dir, BUILD_ALL_TABLES_FEATURES_SQL)


def test_loans_weigh_the_same_however_often_reported(spark):
    bureau = spark.createDataFrame(
        [(1, 10, "Active", -100, 5, 7.0), (1, 11, "Closed", -300, None, None), (2, 12, "Closed", -50, -1, None)],
        "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, DAYS_CREDIT int, CREDIT_DAY_OVERDUE int, AMT_CREDIT_SUM_DEBT double",
    )
    # Credit 10 is late in 1 of 4 months, credit 11 in its only one.
    months = spark.createDataFrame([(10, s) for s in "0CX3"] + [(11, "2"), (99, "5")], "SK_ID_BUREAU long, STATUS string")
    got = {r[0]: tuple(r)[1:] for r in bureau_features(bureau, months).collect()}
    assert got == {1: (2, 0.5, 0.5, -200.0, 7.0, 0.625, 3), 2: (1, 0.0, 0.0, -50.0, None, None, None)}
    payments = spark.createDataFrame(
        [(1, 5, -30.0, -31.0, 10.0, 10.0), (1, 5, -20.0, -10.0, 10.0, 5.0), (1, 6, -5.0, None, 8.0, None)],
        "SK_ID_CURR long, SK_ID_PREV long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double",
    )
    assert tuple(instalment_features(payments).head()) == (1, 0.25, 0.5, 0.75)


def test_correlations_equal_brute_force(spark, odd):
    rows = build_all_tables_features(spark, odd).toPandas().astype(float)
    for r in rank_features_by_correlation(spark, odd).collect():
        pairs = rows[[r.feature, "TARGET"]].dropna()
        assert r.pairs == len(pairs)
        if pairs[r.feature].nunique() > 1 and pairs.TARGET.nunique() > 1:
            assert r.correlation == pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-9)
        else:
            assert r.correlation is None


def test_ranks(spark):
    rows = [(y, float(y), -2.0 * y, 0.1 + 0.2 if y else 0.3, None, 1.0 if i % 4 < 2 else 0.0, 5.0 if i == 1 else None) for i, y in enumerate([0, 1] * 10)]
    table = spark.createDataFrame(rows, "y int, up double, down double, equal double, none double, unrelated double, single double")
    got = label_correlations(table, "y", table.columns[1:]).orderBy("rank").collect()
    assert [(r.feature, r.pairs) for r in got] == [("down", 20), ("up", 20), ("unrelated", 20), ("equal", 20), ("none", 0), ("single", 1)]
    assert [r.correlation for r in got] == [pytest.approx(-1), pytest.approx(1), 0.0, None, None, None]
    assert [r.correlation for r in label_correlations(table.limit(0), "y", ["up"]).collect()] == [None]
