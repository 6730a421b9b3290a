"""Streaming counts, feature-table refreshes and incremental profiles agree
with the batch jobs over all rows, across restarts and repeated batches."""

import json
import math
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from riskframe.operators import features as FT
from riskframe.operators import history as H
from riskframe.operators import profile as P
from riskframe.operators.sampling import bernoulli_sample
from riskframe.plans import credit_history
from riskframe.plans.incremental import apply_profile_batch, refresh_feature_table
from riskframe.sources import logged
from riskframe.sources.tables import read_table, read_tables
from riskframe.streaming.jobs import update_history_status, update_missing_counts
from tests.oracle import rows_of

BUREAU_SCHEMA = "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_DAY_OVERDUE int"


def _scratch():
    return tempfile.mkdtemp(prefix="riskframe-inc-")


def test_stream_history_counts_survive_restart(spark):
    folder = _scratch()
    src, table, ck = f"{folder}/in", f"{folder}/table", f"{folder}/ck"
    # Small made-up credit rows: a null overdue, a repeated row, a key in both batches.
    first = [(1, 10, 0), (1, 11, 5), (2, 20, None), (2, 20, None)]
    second = [(1, 12, 3), (3, 30, 0), (3, 31, -1)]
    spark.createDataFrame(first, BUREAU_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    got1 = update_history_status(spark, src, table, ck, files_per_batch=1)
    assert sorted(rows_of(got1.select(H.KEY, "previous_loans_count", "late_loans", "ontime_loans"))) == [
        (1, 2, 1, 1), (2, 2, 0, 0)]
    spark.createDataFrame(second, BUREAU_SCHEMA).repartition(2).write.mode("append").parquet(src)
    update_history_status(spark, src, table, ck, files_per_batch=1)
    # A restart with nothing new changes nothing.
    got = update_history_status(spark, src, table, ck, files_per_batch=1)
    want = H.history_status(spark.read.parquet(src))
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_stream_missing_counts_match_table(spark, odd):
    folder = _scratch()
    src = f"{odd}/bureau_balance.parquet"
    got = update_missing_counts(spark, src, f"{folder}/t", f"{folder}/ck")
    df = spark.read.parquet(src)
    want = [(c, i + 1, df.count(), df.where(F.col(c).isNull()).count())
            for i, c in enumerate(["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"])]
    assert rows_of(got) == sorted(want, key=repr)


def test_refresh_matches_full_build_and_is_idempotent(spark, odd):
    apps = read_table(spark, odd, "application_train")
    bureau = read_table(spark, odd, "bureau")
    late_apps = apps.where(F.col("SK_ID_CURR") % 4 == 0)
    early_apps = apps.where(F.col("SK_ID_CURR") % 4 != 0)
    late_bureau = bureau.where(F.col("SK_ID_BUREAU") % 3 == 0)
    early_bureau = bureau.where(F.col("SK_ID_BUREAU") % 3 != 0)
    root = _scratch()
    refresh_feature_table(spark, root, early_apps, early_bureau, early_apps, early_bureau, "b1")
    after = refresh_feature_table(spark, root, apps, bureau, late_apps, late_bureau, "b2")
    want = FT.compact_features(apps, bureau).select(*after.columns)
    assert rows_of(after) == rows_of(want)
    again = refresh_feature_table(spark, root, apps, bureau, late_apps, late_bureau, "b2")
    assert rows_of(again) == rows_of(want)


def test_incremental_profile_matches_full_profile(spark, odd):
    tables = read_tables(spark, odd)
    parts = {t: df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(2))) for t, df in tables.items()}
    root = _scratch()
    apply_profile_batch(spark, root, {t: df.where("_b = 0").drop("_b") for t, df in parts.items()}, "one")
    second = {t: df.where("_b = 1").drop("_b") for t, df in parts.items()}
    apply_profile_batch(spark, root, second, "two")
    got = apply_profile_batch(spark, root, second, "two")
    want = P.profile_tables(spark, tables)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_small_batch_writes_only_its_own_rows(spark):
    """Earlier files stay as they are; the new ones hold what the batch brought."""
    schema = "SK_ID_CURR long, note string"
    root, rows = _scratch(), [(i, f"n{i}") for i in range(1000)]
    apply_profile_batch(spark, root, {"t": spark.createDataFrame(rows, schema)}, "large")
    before = files(root)
    small = spark.createDataFrame([(5, "n5"), (5, None), (2000, "n1")], schema)
    profile = {r.column_name: r for r in apply_profile_batch(spark, root, {"t": small}, "small").collect()}
    assert (profile["SK_ID_CURR"].unique_count, profile["note"].unique_count, profile["note"].missing_values) == (1001, 1001, 1)
    after = files(root)
    assert before.items() <= after.items()
    new = [str(p) for p in after.keys() - before.keys() if "/values/data/" in str(p)]
    assert spark.read.parquet(*new).count() == 5

    apps = [(i, 0, "0.5", "0.5", "0.5", "10", "20") for i in range(200)]
    applications = spark.createDataFrame(apps, "SK_ID_CURR long, TARGET int, EXT_SOURCE_1 string, EXT_SOURCE_2 string, EXT_SOURCE_3 string, AMT_CREDIT string, AMT_INCOME_TOTAL string")
    credits = spark.createDataFrame([(i, i, 0, -10) for i in range(200)], BUREAU_SCHEMA + ", DAYS_CREDIT int")
    more = spark.createDataFrame([(7, 900, 3, -20)], BUREAU_SCHEMA + ", DAYS_CREDIT int")
    root = _scratch()
    refresh_feature_table(spark, root, applications, credits, applications, credits, "large")
    before = files(root)
    rows = refresh_feature_table(spark, root, applications, credits.union(more), applications.limit(0), more, "small")
    assert rows.count() == 200 and rows.where("SK_ID_CURR = 7").head().late_loan_ratio == 0.5
    new = [str(p) for p in files(root).keys() - before.keys() if "/data/" in str(p)]
    assert before.items() <= files(root).items() and spark.read.parquet(*new).count() == 1


def test_a_value_of_several_batches_counts_once(spark):
    root = _scratch()
    for i, values in enumerate([["a", None, "b"], ["a", None, "c"], ["a", None, "c", "d"]]):
        profile = apply_profile_batch(spark, root, {"t": spark.createDataFrame([(v,) for v in values], "note string")}, f"b{i}")
    assert [(r.unique_count, r.missing_values, r.percentage) for r in profile.collect()] == [(5, 3, 30.0)]


def test_snapshots_replace_the_batches_before(spark, monkeypatch):
    monkeypatch.setattr(logged, "SNAPSHOT_AFTER", 2)
    table, scans = logged.LoggedTable(spark, _scratch()), []
    assert table.rows() is None
    for i in range(4):
        rows = spark.createDataFrame([(1, i), (10 + i, i)], "SK_ID_CURR int, x int")
        for _ in range(2):  # the second time changes nothing
            table.replace_rows(rows, f"b{i}", ["SK_ID_CURR"])
        scans.append(len(table.live()))
    assert scans == [1, 2, 1, 2]
    got = logged.newest(table.rows(), ["SK_ID_CURR"]).collect()
    assert sorted(map(tuple, got)) == [(1, 3), (10, 0), (11, 1), (12, 2), (13, 3)]


def test_streamed_counts_survive_snapshots(spark, monkeypatch):
    monkeypatch.setattr(logged, "SNAPSHOT_AFTER", 2)
    folder = _scratch()
    credits = spark.createDataFrame([(i % 7, i, i % 3 - 1) for i in range(60)], BUREAU_SCHEMA)
    credits.repartition(5).write.parquet(f"{folder}/in")
    got = update_history_status(spark, f"{folder}/in", f"{folder}/table", f"{folder}/ck", files_per_batch=1)
    want = H.history_status(credits)
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    assert len(logged.LoggedTable(spark, f"{folder}/table").live()) <= 2


def test_dump_rows_round_trip(spark, odd):
    lines = credit_history.dump_rows_as_text(spark, odd)
    bureau = read_table(spark, odd, "bureau")
    parsed = sorted((tuple(json.loads(r.line).get(c) for c in bureau.columns) for r in lines.collect()), key=repr)
    want = sorted((tuple(r) for r in bureau.collect()), key=repr)
    assert len(parsed) == len(want)
    for p, w in zip(parsed, want):
        for a, b in zip(p, w):
            assert (a is None and b is None) or a == b or (isinstance(b, float) and abs(a - b) < 1e-9)


def test_sample_applicants_keeps_all_history_of_chosen(spark, sf001):
    fraction = 0.2
    got = credit_history.sample_applicants_with_history(spark, sf001, fraction=fraction)
    apps = read_table(spark, sf001, "application_train").select("SK_ID_CURR")
    chosen = bernoulli_sample(apps, "SK_ID_CURR", fraction, salt=credit_history.APPLICANT_SAMPLE_SALT)
    n, k = apps.count(), chosen.count()
    assert abs(k - fraction * n) <= 4 * math.sqrt(n * fraction * (1 - fraction))
    bureau = read_table(spark, sf001, "bureau")
    want = bureau.join(chosen, "SK_ID_CURR", "left_semi").select(*got.columns)
    assert rows_of(got) == rows_of(want)
    again = credit_history.sample_applicants_with_history(spark, sf001, fraction=fraction)
    assert rows_of(again) == rows_of(got)
