import pytest
from pyspark.sql import functions as F

from riskframe.plans import credit_history as CH
from riskframe.plans import feature_tables as FTP
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (FTP.build_training_features, FTP.BUILD_TRAINING_FEATURES_SQL),
    (FTP.build_scoring_features, FTP.BUILD_SCORING_FEATURES_SQL),
    (FTP.compact_features_with_count, FTP.COMPACT_FEATURES_WITH_COUNT_SQL),
    (FTP.type_application_measures, FTP.TYPE_APPLICATION_MEASURES_SQL),
    (FTP.assemble_feature_vectors, FTP.ASSEMBLE_FEATURE_VECTORS_SQL),
    (FTP.describe_features, FTP.DESCRIBE_FEATURES_SQL),
])
def test_feature_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_matches(job(spark, d), d, sql)


@pytest.mark.parametrize("job,sql", [
    (CH.history_status, CH.HISTORY_STATUS_SQL),
    (CH.history_day_stats, CH.HISTORY_DAY_STATS_SQL),
    (CH.credits_per_applicant, CH.CREDITS_PER_APPLICANT_SQL),
    (CH.late_loans_per_applicant, CH.LATE_LOANS_PER_APPLICANT_SQL),
    (CH.loan_status_reconciliation, CH.LOAN_STATUS_RECONCILIATION_SQL),
    (CH.status_totals, CH.STATUS_TOTALS_SQL),
    (CH.history_status_all_applicants, CH.HISTORY_STATUS_ALL_APPLICANTS_SQL),
])
def test_history_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_matches(job(spark, d), d, sql)


def test_compact_features_edge_rows(spark):
    from riskframe.operators.features import compact_features

    apps = spark.createDataFrame(
        [
            (1, 0, " 0.25\t", None, "XNA", "1000", "0"),
            (2, 1, "6.1e-01", "", "1,5", " 2000 ", "500"),
            (3, 0, None, None, None, "n/a", "100"),
            (4, 1, "0.1", "0.2", "0.3", "10", "5"),
        ],
        "SK_ID_CURR long, TARGET int, EXT_SOURCE_1 string, EXT_SOURCE_2 string, EXT_SOURCE_3 string, "
        "AMT_CREDIT string, AMT_INCOME_TOTAL string",
    )
    hist = spark.createDataFrame(
        [(1, -100, 5), (1, -300, 0), (1, -200, None), (2, -10, -3), (3, -7, 0), (9, -1, 1)],
        "SK_ID_CURR long, DAYS_CREDIT int, CREDIT_DAY_OVERDUE int",
    )
    rows = {r.SK_ID_CURR: r for r in compact_features(apps, hist).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].EXT_SOURCE_1 == 0.25 and rows[1].EXT_SOURCE_2 == 0.5 and rows[1].EXT_SOURCE_3 == 0.5
    assert rows[1].late_loan_ratio == pytest.approx(1 / 3)
    assert rows[1].avg_DAYS_CREDIT == pytest.approx(-200.0)
    assert rows[1].credit_over_income is None
    assert rows[2].EXT_SOURCE_1 == pytest.approx(0.61) and rows[2].credit_over_income == 4.0
    assert rows[3].credit_over_income is None and rows[3].late_loan_ratio == 0.0


def test_category_indexes_match_sql(spark, sf001, odd):
    from riskframe.plans import wide_features as W

    for d in (sf001, odd):
        assert_matches(W.category_indexes(spark, d), d, W.CATEGORY_INDEXES_SQL)


def test_wide_features_match_sql(spark, sf001, odd):
    from riskframe.plans import wide_features as W

    for d in (sf001, odd):
        assert_matches(W.build_wide_features(spark, d), d, W.BUILD_WIDE_FEATURES_SQL)
