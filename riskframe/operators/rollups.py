"""Features of every applicant from all credit tables.

Monthly and payment rows are first rolled up to their loan, then the loans to
their applicant, so that a loan reported many times weighs as much as another.
Each table is aggregated before it is joined: a join meets one row per
applicant on both sides, whoever holds most rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import parse_decimal, ratio
from riskframe.operators.features import LABEL, MEASURE_COLUMNS
from riskframe.operators.history import KEY, OVERDUE, late_flag

NO_DATE = 365243  # stands for "no date" in day columns


def share(condition: Column) -> Column:
    """Part of a group's rows that meet the condition; a null does not."""
    return F.avg(F.coalesce(condition, F.lit(False)).cast("double"))


def application_features(applications: DataFrame) -> DataFrame:
    """The typed measures, and what they say of each other."""
    measures = {c: parse_decimal(c) for c in MEASURE_COLUMNS}
    measures["DAYS_EMPLOYED"] = F.nullif(measures["DAYS_EMPLOYED"], F.lit(float(NO_DATE)))
    typed = applications.select(KEY, LABEL, *[v.alias(c) for c, v in measures.items()])
    return typed.select(
        "*",
        ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("credit_over_income"),
        ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("annuity_over_income"),
    )


def bureau_features(bureau: DataFrame, months: DataFrame) -> DataFrame:
    """Credits at other lenders and their reported months."""
    late = F.col("STATUS").isin("1", "2", "3", "4", "5")
    loans = months.groupBy("SK_ID_BUREAU").agg(share(late).alias("late_months"), F.max(F.when(late, F.col("STATUS").cast("int")).otherwise(0)).alias("worst"))
    return bureau.join(loans, "SK_ID_BUREAU", "left").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("bureau_loans"),
        share(late_flag(OVERDUE)).alias("late_loan_ratio"),
        share(F.col("CREDIT_ACTIVE") == "Active").alias("bureau_active_share"),
        F.avg(F.col("DAYS_CREDIT").cast("double")).alias("avg_DAYS_CREDIT"),
        F.sum("AMT_CREDIT_SUM_DEBT").alias("bureau_debt"),
        F.avg("late_months").alias("bureau_late_months"),
        F.max("worst").alias("bureau_worst_status"),
    )


def previous_features(previous: DataFrame) -> DataFrame:
    """Earlier applications."""
    return previous.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("previous_applications"),
        share(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("refused_share"),
        F.max("DAYS_DECISION").alias("last_decision"),
        F.avg("AMT_ANNUITY").alias("previous_annuity"),
    )


def pos_features(months: DataFrame) -> DataFrame:
    """Monthly balances of earlier instalment loans."""
    loans = months.groupBy(KEY, "SK_ID_PREV").agg(share(F.col("SK_DPD") > 0).alias("late"), F.max("SK_DPD").alias("dpd"))
    return loans.groupBy(KEY).agg(F.avg("late").alias("pos_late_months"), F.max("dpd").alias("pos_worst_dpd"))


def card_features(months: DataFrame) -> DataFrame:
    """Monthly balances of earlier credit cards."""
    used = ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")
    cards = months.groupBy(KEY, "SK_ID_PREV").agg(F.avg(used).alias("used"), F.max("SK_DPD").alias("dpd"))
    return cards.groupBy(KEY).agg(F.avg("used").alias("card_limit_used"), F.max("dpd").alias("card_worst_dpd"))


def instalment_features(payments: DataFrame) -> DataFrame:
    """Payments of earlier loans: how many came late, and how much was paid."""
    loans = payments.groupBy(KEY, "SK_ID_PREV").agg(
        share(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("late"),
        ratio(F.sum("AMT_PAYMENT"), F.sum("AMT_INSTALMENT")).alias("paid"),
    )
    return loans.groupBy(KEY).agg(
        F.avg("late").alias("late_payments"), F.max("late").alias("worst_late_payments"), F.avg("paid").alias("paid_share")
    )


def all_tables_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per labelled applicant: SK_ID_CURR, TARGET and the features.

    What an applicant has no rows for is null, never filled; repeated rows
    count each time."""
    parts = [
        bureau_features(tables["bureau"], tables["bureau_balance"]),
        previous_features(tables["previous_application"]),
        pos_features(tables["pos_cash_balance"]),
        card_features(tables["credit_card_balance"]),
        instalment_features(tables["installments_payments"]),
    ]
    rows = application_features(tables["application_train"])
    for part in parts:
        rows = rows.join(part, KEY, "left")
    return rows
