"""Roll one-to-many credit history up to one row per applicant.

Every roll-up here is a single ``groupBy`` on the applicant key.  Spark runs
it as a partial aggregate on each map task followed by a final aggregate
after the shuffle, so even an applicant holding a large share of all rows is
reduced to one row per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import ratio

KEY = "SK_ID_CURR"
OVERDUE = "CREDIT_DAY_OVERDUE"


def late_flag(overdue: str = OVERDUE) -> Column:
    """A credit is late when its days past due are above 0."""
    return F.col(overdue) > 0


def ontime_flag(overdue: str = OVERDUE) -> Column:
    """A credit is on time when its days past due are 0 or below; a null
    overdue is neither late nor on time."""
    return F.col(overdue) <= 0


def status_aggregates(overdue: str = OVERDUE) -> list[Column]:
    """Count, late and on-time aggregate expressions (one pass)."""
    return [
        F.count(F.lit(1)).alias("previous_loans_count"),
        F.count_if(late_flag(overdue)).alias("late_loans"),
        F.count_if(ontime_flag(overdue)).alias("ontime_loans"),
    ]


def history_status(history: DataFrame, key: str = KEY, overdue: str = OVERDUE) -> DataFrame:
    """Per key: rows, late rows, on-time rows and late / rows."""
    return (
        history.groupBy(key)
        .agg(*status_aggregates(overdue))
        .withColumn("late_loan_ratio", ratio("late_loans", "previous_loans_count"))
    )


def group_count(history: DataFrame, key: str = KEY, name: str = "count") -> DataFrame:
    """Rows per key."""
    return history.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_count_where(history: DataFrame, condition: Column, key: str = KEY, name: str = "count") -> DataFrame:
    """Matching rows per key; keys with no matching row are absent.  The
    filter runs before the shuffle, so it reaches the scan."""
    return history.where(condition).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_stats(history: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """Per key the mean, minimum and maximum of each column as doubles,
    ignoring nulls: ``avg_<c>``, ``min_<c>``, ``max_<c>``."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"avg_{c}"), F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    return history.groupBy(key).agg(*aggs)


def reconcile_counts(history: DataFrame, key: str = KEY, overdue: str = OVERDUE) -> DataFrame:
    """Per key total, late and on-time counts and whether late + on-time
    equals the total (false exactly when some overdue value is null)."""
    return (
        history.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(late_flag(overdue)).alias("late"),
            F.count_if(ontime_flag(overdue)).alias("ontime"),
        )
        .withColumn("validated", (F.col("late") + F.col("ontime")) == F.col("total"))
    )


def status_totals(history: DataFrame, overdue: str = OVERDUE) -> DataFrame:
    """One row: overall late, on-time and total counts, whether they
    reconcile, late per 100 on-time and late percent (4 places)."""
    counts = history.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(late_flag(overdue)).alias("late"),
        F.count_if(ontime_flag(overdue)).alias("ontime"),
    )
    return counts.select(
        "total",
        "late",
        "ontime",
        ((F.col("late") + F.col("ontime")) == F.col("total")).alias("reconciles"),
        F.round(F.try_divide(F.col("late") * 100.0, F.col("ontime").cast("double")), 4).alias("late_per_100_ontime"),
        F.round(F.try_divide(F.col("late") * 100.0, F.col("total").cast("double")), 4).alias("late_pct"),
    )


def restrict_to_keys(history: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """History rows whose key is in ``keys`` (a semi-join; never duplicates)."""
    return history.join(keys.select(key), key, "left_semi")


def status_for_entities(entities: DataFrame, history: DataFrame, key: str = KEY, overdue: str = OVERDUE) -> DataFrame:
    """History counts for every entity, 0 when it has no history; history of
    unknown entities is ignored.  The ratio is null for no history."""
    status = history.groupBy(key).agg(*status_aggregates(overdue))
    return (
        entities.select(key)
        .distinct()
        .join(status, key, "left")
        .fillna(0, subset=["previous_loans_count", "late_loans", "ontime_loans"])
        .withColumn("late_loan_ratio", ratio("late_loans", "previous_loans_count"))
    )
