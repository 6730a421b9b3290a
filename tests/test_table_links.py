import pytest

from riskframe.operators.links import Link, key_counts, link_keys, link_report
from riskframe.plans.table_links import CHECK_TABLE_LINKS_SQL, check_table_links
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    report = check_table_links(spark, data_dir, str(tmp_path))
    assert_matches(report, data_dir, CHECK_TABLE_LINKS_SQL)
    orphans = spark.read.parquet(f"{tmp_path}/orphans")
    assert orphans.selectExpr("sum(child_rows)").head()[0] == report.selectExpr("sum(orphan_rows)").head()[0]


def test_small_tables(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    child = spark.createDataFrame([(1,), (1,), (1,), (7,), (None,), (None,)], "k int")
    links = [Link("c", "p", "k"), Link("none", "p", "k"), Link("c", "both", "k", ("p", "none"))]
    tables = {"p": parent, "c": child, "none": child.limit(0)}
    report = {tuple(r)[:2]: tuple(r)[3:] for r in link_report(link_keys(key_counts(tables, links), links), links).collect()}
    assert report == {("c", "p"): (6, 2, 3, 1, 1, 3), ("none", "p"): (0, 0, 0, 0, 2, 0), ("c", "both"): (6, 2, 3, 1, 1, 3)}
