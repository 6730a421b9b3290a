import pytest
from pyspark.sql import functions as F

from riskframe.operators import profile as P
from riskframe.plans import profiling as PR
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (PR.profile_credit_tables, PR.PROFILE_CREDIT_TABLES_SQL),
    (PR.profile_missing_only, PR.PROFILE_MISSING_ONLY_SQL),
    (PR.complete_columns_per_table, PR.COMPLETE_COLUMNS_PER_TABLE_SQL),
    (PR.table_shapes, PR.TABLE_SHAPES_SQL),
    (PR.profile_sample_heads, PR.PROFILE_SAMPLE_HEADS_SQL),
    (PR.class_balance, PR.CLASS_BALANCE_SQL),
    (PR.category_share, PR.CATEGORY_SHARE_SQL),
])
def test_profile_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_matches(job(spark, d), d, sql)


def test_approx_profile_within_tolerance(spark, odd):
    exact = {(r.table_name, r.column_name): r.unique_count for r in PR.profile_credit_tables(spark, odd).collect()}
    approx = PR.approx_profile_tables(spark, odd).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        if e <= 10:
            assert r.approx_unique_count == e
        else:
            assert abs(r.approx_unique_count - e) <= 0.05 * e


def test_approx_profile_of_many_values_nulls_and_empty_text(spark):
    many = spark.range(200_000).selectExpr("id", "cast(null as string) as none", "if(id % 3 = 0, '', if(id % 3 = 1, 'x', null)) as text")
    got = {(r.table_name, r.column_name): r for r in P.approx_profile_tables(spark, {"m": many, "e": many.limit(0)}).collect()}
    assert abs(got["m", "id"].approx_unique_count - 200_000) <= 10_000
    assert got["m", "none"].approx_unique_count == 1 and got["m", "none"].percentage == 100
    assert got["m", "text"].approx_unique_count == 3
    assert got["e", "id"].approx_unique_count == 0 and got["e", "id"].percentage is None


def test_profile_edge_cases(spark):
    empty = spark.createDataFrame([], "a string, `b.c` double")
    nulls = spark.createDataFrame([(None, 1.0), (None, -0.0), (None, 0.0), ("x", None)], "a string, `b c` double")
    prof = {(r.table_name, r.column_name): r for r in P.profile_tables(spark, {"e": empty, "n": nulls}).collect()}
    assert prof[("e", "a")].unique_count == 0 and prof[("e", "a")].percentage is None
    assert prof[("n", "a")].unique_count == 2 and prof[("n", "a")].missing_values == 3
    assert prof[("n", "a")].percentage == 75.0
    assert prof[("n", "b c")].unique_count == 3  # 1.0, 0.0 (= -0.0) and null
    assert sorted(r.ordinal for r in prof.values()) == [1, 2, 3, 4]


def test_more_cells_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "CELLS_PER_TASK", 100)
    monkeypatch.setattr(P, "BLOCK_BYTES", 1)
    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, null, id % 3 / 2) as x")
    values = P.value_counts("t", rows)
    assert P.dealt_by_value(values, P.cell_count({"t": rows})).rdd.getNumPartitions() == 20
    assert values.where("position = 2").count() <= 3 * rows.rdd.getNumPartitions()
    got = {r.position: (r.unique_count, r.missing_values, r.rows) for r in P.column_counts({"t": rows}).collect()}
    assert got == {1: (1000, 0, 1000), 2: (3, 334, 1000)}


def test_many_values_are_dealt_in_few_rows(spark):
    """Equal numbers meet also where only one of their blocks has nulls."""
    whole = spark.range(20_000).selectExpr("id", "if(id = 7, null, id % 5000) as n", "if(id % 2 = 0, 0.0D, -0.0D) as zero").coalesce(1)
    assert P.value_counts("t", whole).count() <= 3 * P.PACKS
    both = whole.union(whole.where("id != 7"))
    got = {r.position: (r.unique_count, r.missing_values, r.rows) for r in P.column_counts({"t": both}).collect()}
    assert got == {1: (20_000, 0, 39_999), 2: (5_001, 1, 39_999), 3: (1, 0, 39_999)}


def test_a_filter_over_many_columns_is_planned_soon(spark):
    rows = spark.range(100).select(*[(F.col("id") + i).alias(f"x{i}") for i in range(40)])
    stored = spark.createDataFrame(rows.collect(), rows.schema)
    chosen = stored.where(F.pmod(F.xxhash64(*stored.columns), F.lit(2)) < 2)
    assert {r.unique_count for r in P.profile_tables(spark, {"t": chosen}).collect()} == {100}


def test_one_null_in_32_rows_rounds_half_up(spark):
    df = spark.createDataFrame([(None,)] + [("v",)] * 31, "a string")
    row = P.profile_tables(spark, {"t": df}).collect()[0]
    assert row.percentage == 3.13


def test_table_head_extracts_round_trip(spark, odd):
    import json

    got = PR.table_head_extracts(spark, odd)
    rows = got.where(F.col("table_name") == "bureau").orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 299
    first = json.loads(rows[0].row_json)
    assert "AMT_ANNUITY" in first
