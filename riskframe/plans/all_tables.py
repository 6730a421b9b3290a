"""Features from all credit tables, and how well they predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.correlation import label_correlations
from riskframe.operators.features import LABEL, MEASURE_COLUMNS
from riskframe.operators.history import KEY
from riskframe.operators.rollups import NO_DATE, all_tables_features
from riskframe.plans.sqlparts import num
from riskframe.runtime import output_dir
from riskframe.sources.tables import CREDIT_TABLES, read_tables


def build_all_tables_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Features of every labelled applicant from the application, credits at
    other lenders, earlier applications, balances and payments, written as a
    Parquet table to ``out``, a new folder."""
    out = out or output_dir(spark, "build_all_tables_features")
    tables = read_tables(spark, data_dir, [t for t in CREDIT_TABLES if t != "application_test"])
    all_tables_features(tables).write.parquet(out)
    return spark.read.parquet(out)


_MEASURES = {c: num(c) for c in MEASURE_COLUMNS}
_MEASURES["DAYS_EMPLOYED"] = f"NULLIF({_MEASURES['DAYS_EMPLOYED']}, {NO_DATE})"

BUILD_ALL_TABLES_FEATURES_SQL = f"""
WITH a AS (SELECT SK_ID_CURR, TARGET, {', '.join(f'{v} AS {c}' for c, v in _MEASURES.items())} FROM application_train),
months AS (
  SELECT SK_ID_BUREAU, AVG(CAST(STATUS BETWEEN '1' AND '5' AS INTEGER)) AS late,
         MAX(CASE WHEN STATUS BETWEEN '1' AND '5' THEN CAST(STATUS AS INTEGER) ELSE 0 END) AS worst
  FROM (SELECT SK_ID_BUREAU, COALESCE(STATUS, '') AS STATUS FROM bureau_balance) GROUP BY ALL
),
b AS (
  SELECT SK_ID_CURR, COUNT(*) AS bureau_loans, AVG(CAST(COALESCE(CREDIT_DAY_OVERDUE > 0, FALSE) AS INTEGER)) AS late_loan_ratio,
         AVG(CAST(COALESCE(CREDIT_ACTIVE = 'Active', FALSE) AS INTEGER)) AS bureau_active_share, AVG(DAYS_CREDIT) AS avg_DAYS_CREDIT,
         SUM(AMT_CREDIT_SUM_DEBT) AS bureau_debt, AVG(late) AS bureau_late_months, MAX(worst) AS bureau_worst_status
  FROM bureau LEFT JOIN months USING (SK_ID_BUREAU) GROUP BY ALL
),
p AS (
  SELECT SK_ID_CURR, COUNT(*) AS previous_applications, AVG(CAST(COALESCE(NAME_CONTRACT_STATUS = 'Refused', FALSE) AS INTEGER)) AS refused_share,
         MAX(DAYS_DECISION) AS last_decision, AVG(AMT_ANNUITY) AS previous_annuity
  FROM previous_application GROUP BY ALL
),
pos AS (
  SELECT SK_ID_CURR, AVG(late) AS pos_late_months, MAX(dpd) AS pos_worst_dpd
  FROM (SELECT SK_ID_CURR, SK_ID_PREV, AVG(CAST(COALESCE(SK_DPD > 0, FALSE) AS INTEGER)) AS late, MAX(SK_DPD) AS dpd
        FROM pos_cash_balance GROUP BY ALL) GROUP BY ALL
),
card AS (
  SELECT SK_ID_CURR, AVG(used) AS card_limit_used, MAX(dpd) AS card_worst_dpd
  FROM (SELECT SK_ID_CURR, SK_ID_PREV, AVG(AMT_BALANCE / NULLIF(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE), 0)) AS used, MAX(SK_DPD) AS dpd
        FROM credit_card_balance GROUP BY ALL) GROUP BY ALL
),
paid AS (
  SELECT SK_ID_CURR, AVG(late) AS late_payments, MAX(late) AS worst_late_payments, AVG(paid) AS paid_share
  FROM (SELECT SK_ID_CURR, SK_ID_PREV, AVG(CAST(COALESCE(DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT, FALSE) AS INTEGER)) AS late,
               SUM(AMT_PAYMENT) / NULLIF(SUM(AMT_INSTALMENT), 0) AS paid
        FROM installments_payments GROUP BY ALL) GROUP BY ALL
)
SELECT a.*, AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) AS credit_over_income, AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0) AS annuity_over_income,
       b.* EXCLUDE (SK_ID_CURR), p.* EXCLUDE (SK_ID_CURR), pos.* EXCLUDE (SK_ID_CURR), card.* EXCLUDE (SK_ID_CURR), paid.* EXCLUDE (SK_ID_CURR)
FROM a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN pos USING (SK_ID_CURR)
LEFT JOIN card USING (SK_ID_CURR) LEFT JOIN paid USING (SK_ID_CURR)
"""


def feature_names(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in (KEY, LABEL)]


def rank_features_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of all tables by its correlation with repayment trouble,
    the strongest first."""
    rows = build_all_tables_features(spark, data_dir)
    return label_correlations(rows, LABEL, feature_names(rows))
