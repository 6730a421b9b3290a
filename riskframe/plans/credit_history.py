"""Jobs over the outside-credit history (``bureau``).

Each job reads only the columns it needs (the scan's ReadSchema shows the
pruning) and runs one aggregate keyed on the applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import history as H
from riskframe.plans.sqlparts import uniform
from riskframe.runtime import output_dir
from riskframe.sources.tables import read_table


def history_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant in bureau: credit count, late and on-time credits and
    the late share.  A null overdue counts in the total only."""
    bureau = read_table(spark, data_dir, "bureau").select(H.KEY, H.OVERDUE)
    return H.history_status(bureau)


HISTORY_STATUS_SQL = """
SELECT SK_ID_CURR,
       CAST(COUNT(*) AS BIGINT) AS previous_loans_count,
       CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS BIGINT) AS late_loans,
       CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE <= 0) AS BIGINT) AS ontime_loans,
       CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS DOUBLE) / COUNT(*) AS late_loan_ratio
FROM bureau GROUP BY SK_ID_CURR
"""


def history_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant mean, minimum and maximum of the credit start day and of
    the days overdue, ignoring nulls."""
    bureau = read_table(spark, data_dir, "bureau").select(H.KEY, "DAYS_CREDIT", H.OVERDUE)
    return H.group_stats(bureau, ["DAYS_CREDIT", H.OVERDUE])


HISTORY_DAY_STATS_SQL = """
SELECT SK_ID_CURR,
       AVG(CAST(DAYS_CREDIT AS DOUBLE)) AS avg_DAYS_CREDIT,
       CAST(MIN(DAYS_CREDIT) AS DOUBLE) AS min_DAYS_CREDIT,
       CAST(MAX(DAYS_CREDIT) AS DOUBLE) AS max_DAYS_CREDIT,
       AVG(CAST(CREDIT_DAY_OVERDUE AS DOUBLE)) AS avg_CREDIT_DAY_OVERDUE,
       CAST(MIN(CREDIT_DAY_OVERDUE) AS DOUBLE) AS min_CREDIT_DAY_OVERDUE,
       CAST(MAX(CREDIT_DAY_OVERDUE) AS DOUBLE) AS max_CREDIT_DAY_OVERDUE
FROM bureau GROUP BY SK_ID_CURR
"""


def credits_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of outside credits per applicant."""
    bureau = read_table(spark, data_dir, "bureau").select(H.KEY)
    return H.group_count(bureau, name="credits")


CREDITS_PER_APPLICANT_SQL = """
SELECT SK_ID_CURR, CAST(COUNT(*) AS BIGINT) AS credits FROM bureau GROUP BY SK_ID_CURR
"""


def late_loans_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant with a currently overdue credit, how many it has."""
    bureau = read_table(spark, data_dir, "bureau").select(H.KEY, H.OVERDUE)
    return H.group_count_where(bureau, H.late_flag(), name="late_loans")


LATE_LOANS_PER_APPLICANT_SQL = """
SELECT SK_ID_CURR, CAST(COUNT(*) AS BIGINT) AS late_loans
FROM bureau WHERE CREDIT_DAY_OVERDUE > 0 GROUP BY SK_ID_CURR
"""


def loan_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant total, late and on-time counts, flagging applicants whose
    late and on-time counts do not add up to the total.  The applicants that
    fail are written to a report folder."""
    bureau = read_table(spark, data_dir, "bureau").select(H.KEY, H.OVERDUE)
    checked = H.reconcile_counts(bureau)
    out = output_dir(spark, "loan_status_reconciliation")
    checked.write.mode("overwrite").parquet(f"{out}/all")
    stored = spark.read.parquet(f"{out}/all")
    stored.where(~F.col("validated")).write.mode("overwrite").parquet(f"{out}/failed")
    return stored


LOAN_STATUS_RECONCILIATION_SQL = """
SELECT SK_ID_CURR,
       CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS BIGINT) AS late,
       CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE <= 0) AS BIGINT) AS ontime,
       (COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) + COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE <= 0)) = COUNT(*) AS validated
FROM bureau GROUP BY SK_ID_CURR
"""


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of overall late, on-time and total credit counts and rates."""
    bureau = read_table(spark, data_dir, "bureau").select(H.OVERDUE)
    return H.status_totals(bureau)


STATUS_TOTALS_SQL = """
WITH c AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total,
         CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS BIGINT) AS late,
         CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE <= 0) AS BIGINT) AS ontime
  FROM bureau
)
SELECT total, late, ontime, late + ontime = total AS reconciles,
       ROUND(late * 100.0 / NULLIF(ontime, 0), 4) AS late_per_100_ontime,
       ROUND(late * 100.0 / NULLIF(total, 0), 4) AS late_pct
FROM c
"""


def history_status_all_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """History counts for every applicant of both application tables,
    0 for applicants without outside credit."""
    ids = read_table(spark, data_dir, "application_train").select(H.KEY).unionByName(
        read_table(spark, data_dir, "application_test").select(H.KEY)
    )
    bureau = read_table(spark, data_dir, "bureau").select(H.KEY, H.OVERDUE)
    return H.status_for_entities(ids, bureau)


HISTORY_STATUS_ALL_APPLICANTS_SQL = """
WITH ids AS (
  SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), s AS (
  SELECT SK_ID_CURR, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS late,
         COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE <= 0) AS ontime
  FROM bureau GROUP BY SK_ID_CURR
)
SELECT ids.SK_ID_CURR,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS previous_loans_count,
       CAST(COALESCE(s.late, 0) AS BIGINT) AS late_loans,
       CAST(COALESCE(s.ontime, 0) AS BIGINT) AS ontime_loans,
       CAST(COALESCE(s.late, 0) AS DOUBLE) / NULLIF(COALESCE(s.n, 0), 0) AS late_loan_ratio
FROM ids LEFT JOIN s ON ids.SK_ID_CURR = s.SK_ID_CURR
"""


SAMPLE_COLUMNS = (H.KEY, "SK_ID_BUREAU", "CREDIT_ACTIVE", "DAYS_CREDIT", H.OVERDUE)
APPLICANT_SAMPLE_FRACTION = 0.001
APPLICANT_SAMPLE_SALT = "applicant-sample"


def sample_applicants_with_history(
    spark: SparkSession, data_dir: str, fraction: float = APPLICANT_SAMPLE_FRACTION
) -> DataFrame:
    """Choose each labelled applicant independently with probability
    ``fraction`` (a repeatable draw from the applicant id) and keep every
    outside-credit row of the chosen ones.  The chosen applicants and their
    credit rows are both written; the credit rows are returned."""
    from riskframe.operators.sampling import bernoulli_sample

    applicants = read_table(spark, data_dir, "application_train").select(H.KEY)
    chosen = bernoulli_sample(applicants, H.KEY, fraction, salt=APPLICANT_SAMPLE_SALT)
    out = output_dir(spark, "sample_applicants_with_history")
    chosen.write.mode("overwrite").parquet(f"{out}/applicants")
    stored = spark.read.parquet(f"{out}/applicants")
    bureau = read_table(spark, data_dir, "bureau").select(*SAMPLE_COLUMNS)
    H.restrict_to_keys(bureau, stored).write.mode("overwrite").parquet(f"{out}/bureau")
    return spark.read.parquet(f"{out}/bureau")


SAMPLE_APPLICANTS_WITH_HISTORY_SQL = f"""
SELECT b.SK_ID_CURR, b.SK_ID_BUREAU, b.CREDIT_ACTIVE, b.DAYS_CREDIT, b.CREDIT_DAY_OVERDUE
FROM bureau b
WHERE b.SK_ID_CURR IN (
  SELECT SK_ID_CURR FROM application_train
  WHERE {uniform(APPLICANT_SAMPLE_SALT, "SK_ID_CURR")} < {APPLICANT_SAMPLE_FRACTION}
)
"""


def dump_rows_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outside-credit row, repeats kept, as one JSON text line (nulls
    written as JSON null), saved as text files; returns the saved lines.

    Each run writes a new, time-stamped folder under the job's output
    folder, so the newest folder replaces the earlier output for readers
    while nothing written before is deleted."""
    from riskframe.sources.text_files import rows_as_json_lines, write_lines

    path = output_dir(spark, "dump_rows_as_text")
    write_lines(rows_as_json_lines(read_table(spark, data_dir, "bureau"), keep_nulls=True), path)
    return spark.read.text(path).select(F.col("value").alias("line"))
