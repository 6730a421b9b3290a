"""Profiling jobs over the eight credit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import profile as P
from riskframe.operators.drift import compare_columns
from riskframe.operators.features import LABEL, MEASURE_COLUMNS
from riskframe.operators.history import KEY
from riskframe.plans.sqlparts import num
from riskframe.runtime import output_dir
from riskframe.sources import reports as R
from riskframe.sources.tables import CREDIT_TABLES, read_table, read_tables

HEAD_ROWS = 299

PROFILE_SCHEMA = (
    "ordinal int, table_name string, column_name string, position int, unique_count long, "
    "missing_values long, percentage double"
)


def profile_credit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct counts of every column of the credit tables.
    Writes the nested report, reads it back and flattens it, ranks the rows
    and writes them as a header CSV; returns the ranked rows."""
    profile = P.profile_tables(spark, read_tables(spark, data_dir))
    out = output_dir(spark, "profile_credit_tables")
    R.write_nested_profile(profile, f"{out}/nested")
    ranked = P.rank_profile(R.read_nested_profile(spark, f"{out}/nested"))
    R.write_csv(ranked, f"{out}/ranked_csv")
    return R.read_csv(spark, f"{out}/ranked_csv", PROFILE_SCHEMA)


def _profile_sql(tables=CREDIT_TABLES, distinct: bool = True, source: str = "{t}") -> str:
    blocks = []
    for t in tables:
        src = source.format(t=t)
        uniq = (
            "COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END)" if distinct else "NULL"
        )
        blocks.append(f"""
SELECT '{t}' AS table_name, c.column_name, CAST(c.column_index AS INTEGER) AS position,
       CAST(CASE WHEN r.n = 0 THEN {'0' if distinct else 'NULL'} ELSE s.u END AS BIGINT) AS unique_count,
       CAST(COALESCE(s.m, 0) AS BIGINT) AS missing_values,
       ROUND(COALESCE(s.m, 0) * 100.0 / NULLIF(r.n, 0), 2) AS percentage
FROM (SELECT column_name, column_index FROM duckdb_columns() WHERE table_name = '{t}') c
CROSS JOIN (SELECT COUNT(*) AS n FROM {src}) r
LEFT JOIN (
  SELECT column_name, {uniq} AS u, COUNT(*) FILTER (WHERE value IS NULL) AS m
  FROM (SELECT COLUMNS(*)::VARCHAR FROM {src}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name
) s ON s.column_name = c.column_name""")
    union = "\nUNION ALL\n".join(blocks)
    return f"""
WITH p AS ({union})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY table_name, missing_values, position) AS INTEGER) AS ordinal,
       table_name, column_name, position, unique_count, missing_values, percentage
FROM p
"""


PROFILE_CREDIT_TABLES_SQL = _profile_sql()


def profile_missing_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value profile of every credit-table column without distinct
    counts: one aggregate per table, no shuffle of rows."""
    return P.profile_tables(spark, read_tables(spark, data_dir), distinct=False)


PROFILE_MISSING_ONLY_SQL = _profile_sql(distinct=False)


def approx_profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile with distinct counts estimated from sketches (exact for columns
    with few values), for tables too large for exact distinct counts."""
    return P.approx_profile_tables(spark, read_tables(spark, data_dir))


def complete_columns_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit table, how many columns never hold a null."""
    profile = P.profile_tables(spark, read_tables(spark, data_dir), distinct=False)
    return P.complete_columns(profile)


COMPLETE_COLUMNS_PER_TABLE_SQL = (
    "SELECT table_name, CAST(COUNT(*) FILTER (WHERE missing_values = 0) AS BIGINT) AS complete_features, "
    "CAST(COUNT(*) AS INTEGER) AS column_count FROM (" + PROFILE_MISSING_ONLY_SQL + ") GROUP BY table_name"
)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of each credit table."""
    return P.table_shapes(read_tables(spark, data_dir))


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM {t}) AS row_count, "
    f"CAST(COUNT(*) AS INTEGER) AS column_count, list(column_name ORDER BY column_index) AS column_names "
    f"FROM duckdb_columns() WHERE table_name = '{t}'"
    for t in CREDIT_TABLES
)


def profile_sample_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 299-row head of each credit table (ordered by every
    column); writes each head and the ranked profile as header CSV."""
    tables = read_tables(spark, data_dir)
    out = output_dir(spark, "profile_sample_heads")
    heads = {}
    for t, df in tables.items():
        P.head_rows(df, HEAD_ROWS).write.mode("overwrite").parquet(f"{out}/staged/{t}")
        heads[t] = spark.read.parquet(f"{out}/staged/{t}")
        R.write_csv(heads[t], f"{out}/heads/{t}")
    profile = P.profile_tables(spark, heads)
    R.write_csv(profile, f"{out}/ranked_csv")
    return R.read_csv(spark, f"{out}/ranked_csv", PROFILE_SCHEMA)


def _head_source(t: str) -> str:
    return f"(SELECT * FROM {t} ORDER BY ALL ASC NULLS FIRST LIMIT {HEAD_ROWS})"


PROFILE_SAMPLE_HEADS_SQL = _profile_sql(source="{t}_head").replace(
    "WITH p AS (",
    "WITH " + ", ".join(f"{t}_head AS {_head_source(t)}" for t in CREDIT_TABLES) + ", p AS (",
    1,
)


def table_head_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 299-row head of each credit table with its rank and the row as a
    JSON object; each head is also written as a header CSV."""
    tables = read_tables(spark, data_dir)
    out = output_dir(spark, "table_head_extracts")
    parts = []
    for t, df in tables.items():
        head = P.ranked_head(df, HEAD_ROWS)
        head.write.mode("overwrite").parquet(f"{out}/staged/{t}")
        stored = spark.read.parquet(f"{out}/staged/{t}")
        R.write_csv(stored.orderBy("rank").drop("rank"), f"{out}/csv/{t}")
        parts.append(
            stored.select(
                F.lit(t).alias("table_name"),
                F.col("rank").cast("int").alias("rank"),
                F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias(
                    "row_json"
                ),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label class (0 and 1) and their percent shares."""
    return P.class_balance(read_table(spark, data_dir, "application_train").select("TARGET"))


CLASS_BALANCE_SQL = """
WITH c AS (SELECT TARGET, COUNT(*) AS n FROM application_train WHERE TARGET IN (0, 1) GROUP BY TARGET)
SELECT TARGET, CAST(n AS BIGINT) AS rows, ROUND(n * 100.0 / SUM(n) OVER (), 2) AS pct FROM c
"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applicants in each occupation category, missing included."""
    return P.category_share(read_table(spark, data_dir, "application_train").select("OCCUPATION_TYPE"), "OCCUPATION_TYPE")


CATEGORY_SHARE_SQL = """
SELECT OCCUPATION_TYPE, CAST(COUNT(*) AS BIGINT) AS rows,
       COUNT(*) * 100.0 / (SELECT COUNT(*) FROM application_train) AS pct
FROM application_train GROUP BY OCCUPATION_TYPE
"""


def compare_applicant_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns in which unlabelled applicants differ from the labelled
    ones, most different first."""
    labelled, unlabelled = (read_table(spark, data_dir, t) for t in ("application_train", "application_test"))
    columns = [c for c in labelled.columns if c in unlabelled.columns and c != KEY]
    found = compare_columns(labelled, unlabelled, columns, MEASURE_COLUMNS)
    return found.withColumnsRenamed({"left_missing": "labelled_missing", "right_missing": "unlabelled_missing"})


COMPARE_APPLICANT_POPULATIONS_SQL = f"""
WITH cells AS (
  SELECT 1 AS l, 0 AS r, column_name, value
  FROM (SELECT COLUMNS(* EXCLUDE ({KEY}, {LABEL}))::VARCHAR FROM application_train) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 0, 1, column_name, value
  FROM (SELECT COLUMNS(* EXCLUDE ({KEY}))::VARCHAR FROM application_test) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), kinds AS (
  SELECT column_name, data_type <> 'VARCHAR' OR column_name IN {MEASURE_COLUMNS} AS is_number
  FROM duckdb_columns() WHERE table_name = 'application_test' AND column_name <> '{KEY}'
), typed AS (
  SELECT column_name, is_number, l, r, CASE WHEN is_number THEN {num('value')} END AS number, CASE WHEN NOT is_number THEN value END AS text
  FROM kinds LEFT JOIN cells USING (column_name)
), counts AS (
  SELECT column_name, number, text, SUM(l) AS l, SUM(r) AS r FROM typed WHERE number IS NOT NULL OR text IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT column_name, number, l / NULLIF(SUM(l) OVER w, 0) AS l, r / NULLIF(SUM(r) OVER w, 0) AS r FROM counts WINDOW w AS (PARTITION BY column_name)
), gaps AS (
  SELECT column_name, number, ABS(l - r) AS own, ABS(SUM(l) OVER w - SUM(r) OVER w) AS upto FROM shares WINDOW w AS (PARTITION BY column_name ORDER BY number)
), differences AS (
  SELECT column_name, COALESCE(MAX(upto) FILTER (WHERE number IS NOT NULL), SUM(own) FILTER (WHERE number IS NULL) / 2) AS difference FROM gaps GROUP BY ALL
), missing AS (
  SELECT column_name, SUM(l) FILTER (WHERE number IS NULL AND text IS NULL) / NULLIF(SUM(l), 0) AS l,
         SUM(r) FILTER (WHERE number IS NULL AND text IS NULL) / NULLIF(SUM(r), 0) AS r, SUM(l) AS nl, SUM(r) AS nr FROM typed GROUP BY ALL
)
SELECT column_name, CASE WHEN nl > 0 THEN COALESCE(m.l, 0) END AS labelled_missing, CASE WHEN nr > 0 THEN COALESCE(m.r, 0) END AS unlabelled_missing,
       difference, CAST(ROW_NUMBER() OVER (ORDER BY ROUND(difference, 12) DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM missing m LEFT JOIN differences USING (column_name)
"""
