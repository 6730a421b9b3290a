import pytest

from riskframe.operators.drift import compare_columns
from riskframe.plans.profiling import COMPARE_APPLICANT_POPULATIONS_SQL, compare_applicant_populations
from riskframe.plans.score_runs import CHOOSE_SCORE_CUTOFFS_SQL, choose_score_cutoffs
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (compare_applicant_populations, COMPARE_APPLICANT_POPULATIONS_SQL), (choose_score_cutoffs, CHOOSE_SCORE_CUTOFFS_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_small_tables(spark):
    schema = "n int, word string, amount string, none double"
    left = spark.createDataFrame([(1, "a", "1.0", None), (2, "a", " 1e0", None), (3, "b", "?", None), (4, None, None, None)], schema)
    right = spark.createDataFrame([(3, "a", "1", 5.0), (9, "A", "1", 5.0)], schema)
    got = {r.column_name: tuple(r)[1:] for r in compare_columns(left, right, left.columns, ["amount"]).collect()}
    assert got == {"word": (0.25, 0.0, pytest.approx(0.5), 2), "n": (0.0, 0.0, 0.5, 1), "amount": (0.5, 0.0, 0.0, 3), "none": (1.0, 0.0, None, 4)}
    turned = {r.column_name: r.difference for r in compare_columns(right, left, left.columns, ["amount"]).collect()}
    assert turned == pytest.approx({c: d for c, (_, _, d, _) in got.items()})
    assert [tuple(r) for r in compare_columns(left.limit(0), right, ["n"]).collect()] == [("n", None, 0.0, None, 1)]
