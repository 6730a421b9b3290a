"""Streaming jobs: credit-history counts and missing-value counts kept
current while rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import ratio
from riskframe.operators.history import KEY, OVERDUE, status_aggregates
from riskframe.runtime import output_dir
from riskframe.sources.tables import table_path as source_path_of
from riskframe.streaming.keyed_counts import current_rows, file_stream, run_to_table

STATUS_COUNTS = ("previous_loans_count", "late_loans", "ontime_loans")
BALANCE_COLUMNS = ("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS")


def update_history_status(
    spark: SparkSession, history_path: str, table_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Fold every outside-credit row that has arrived under ``history_path``
    into the per-applicant counts and return the current counts.

    Run it again with the same ``table_path`` and ``checkpoint_path`` after
    more files arrive (or after a stop): only the new files are read.
    """
    stream = file_stream(spark, history_path, [KEY, OVERDUE], files_per_batch)
    run_to_table(stream.groupBy(KEY).agg(*status_aggregates(OVERDUE)), table_path, checkpoint_path, [KEY])
    return current_rows(spark, table_path, [KEY], STATUS_COUNTS).withColumn(
        "late_loan_ratio", ratio("late_loans", "previous_loans_count")
    )


def update_missing_counts(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    columns=BALANCE_COLUMNS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running row and missing-value counts of each named column of the rows
    that have arrived under ``source_path``.  Rows of any age are ordinary
    input: nothing is dropped as late.  ``position`` is the column's 1-based
    place in the list."""
    stream = file_stream(spark, source_path, list(columns), files_per_batch)
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"`{c}`").isNull().alias("missing"),
        )
        for i, c in enumerate(columns)
    ])
    counts = (
        stream.select(F.inline(cells))
        .groupBy("column_name", "position")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("missing")).alias("missing_values"))
    )
    run_to_table(counts, table_path, checkpoint_path, ["column_name"])
    return current_rows(spark, table_path, ["column_name"], ["position", "rows", "missing_values"])


def stream_history_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-applicant credit history counts of ``bureau`` read as a stream,
    with state and progress in a fresh checkpoint folder."""
    out = output_dir(spark, "stream_history_status")
    return update_history_status(spark, source_path_of(data_dir, "bureau"), f"{out}/table", f"{out}/checkpoint")


def stream_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running row and missing-value counts of the monthly credit statuses
    (``bureau_balance``) read as a stream."""
    out = output_dir(spark, "stream_missing_counts")
    return update_missing_counts(spark, source_path_of(data_dir, "bureau_balance"), f"{out}/table", f"{out}/checkpoint")


MISSING_COUNTS_SQL = """
SELECT 'SK_ID_BUREAU' AS column_name, 1 AS position, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS BIGINT) AS missing_values FROM bureau_balance
UNION ALL
SELECT 'MONTHS_BALANCE', 2, CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE MONTHS_BALANCE IS NULL) AS BIGINT) FROM bureau_balance
UNION ALL
SELECT 'STATUS', 3, CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE STATUS IS NULL) AS BIGINT) FROM bureau_balance
"""
