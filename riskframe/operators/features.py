"""Feature tables built from applications and their outside-credit history.

The compact recipe gives six features per applicant:

1. ``EXT_SOURCE_1``, ``EXT_SOURCE_2``, ``EXT_SOURCE_3``: the outside scores,
   read from raw text, 0.5 when missing or unreadable;
2. ``late_loan_ratio``: late credits / all credits;
3. ``avg_DAYS_CREDIT``: mean start day of the credits;
4. ``credit_over_income``: credit amount / income, null when either is
   unreadable or the income is 0.

History is aggregated once, in a single ``groupBy``, and joined once.  The
aggregate is already hash-partitioned on the key, so the join only shuffles
the application side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import any_null, null_names, parse_decimal, ratio
from riskframe.operators.history import KEY, OVERDUE, late_flag, ontime_flag

LABEL = "TARGET"
SCORE_COLUMNS = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
COMPACT_FEATURES = (
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
    "late_loan_ratio",
    "avg_DAYS_CREDIT",
    "credit_over_income",
)
# The nine raw-text measures of an application.
MEASURE_COLUMNS = (
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
)
SCORE_FILL = 0.5


def history_summary(history: DataFrame, key: str = KEY) -> DataFrame:
    """One pass over history: credit count, late and on-time counts, mean,
    minimum and maximum start day, and mean days overdue."""
    days = F.col("DAYS_CREDIT").cast("double")
    return history.groupBy(key).agg(
        F.count(F.lit(1)).alias("previous_loans_count"),
        F.count_if(late_flag(OVERDUE)).alias("late_loans"),
        F.count_if(ontime_flag(OVERDUE)).alias("ontime_loans"),
        F.avg(days).alias("avg_DAYS_CREDIT"),
        F.min(days).alias("min_DAYS_CREDIT"),
        F.max(days).alias("max_DAYS_CREDIT"),
        F.avg(F.col(OVERDUE).cast("double")).alias("avg_CREDIT_DAY_OVERDUE"),
    )


def compact_features(
    applications: DataFrame,
    history: DataFrame,
    *,
    labelled: bool = True,
    with_count: bool = False,
    how: str = "inner",
    fill_missing_history: bool = False,
    key: str = KEY,
) -> DataFrame:
    """The six-feature table, one row per applicant.

    ``how="inner"`` keeps applicants with at least one history row; ``"left"``
    keeps every applicant, and with ``fill_missing_history`` their history
    features become 0.  ``with_count`` adds ``previous_loans_count`` after the
    six features.
    """
    apps = applications.select(
        key,
        *([F.col(LABEL)] if labelled else []),
        *[F.coalesce(parse_decimal(c), F.lit(SCORE_FILL)).alias(c) for c in SCORE_COLUMNS],
        ratio(parse_decimal("AMT_CREDIT"), parse_decimal("AMT_INCOME_TOTAL")).alias("credit_over_income"),
    )
    summary = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("previous_loans_count"),
        F.count_if(late_flag(OVERDUE)).alias("late_loans"),
        F.avg(F.col("DAYS_CREDIT").cast("double")).alias("avg_DAYS_CREDIT"),
    )
    joined = apps.join(summary, key, how)
    late_ratio = ratio("late_loans", "previous_loans_count")
    avg_days = F.col("avg_DAYS_CREDIT")
    if fill_missing_history:
        late_ratio = F.coalesce(late_ratio, F.lit(0.0))
        avg_days = F.coalesce(avg_days, F.lit(0.0))
    out = [
        *[F.col(c) for c in SCORE_COLUMNS],
        late_ratio.alias("late_loan_ratio"),
        avg_days.alias("avg_DAYS_CREDIT"),
        F.col("credit_over_income"),
    ]
    if with_count:
        out.append(F.coalesce(F.col("previous_loans_count"), F.lit(0)).cast("long").alias("previous_loans_count"))
    if labelled:
        out.append(F.col(LABEL))
    out.append(F.col(key))
    return joined.select(*out)


def complete_rows(features: DataFrame, columns: Sequence[str] = COMPACT_FEATURES) -> DataFrame:
    """Rows with no null among ``columns`` (models and distances need them)."""
    return features.where(~any_null(columns))


def incomplete_rows(features: DataFrame, columns: Sequence[str] = COMPACT_FEATURES, key: str = KEY) -> DataFrame:
    """Rows with a null feature and the names of their null features."""
    return features.where(any_null(columns)).select(key, null_names(columns).alias("null_features"))


def feature_array(columns: Sequence[str] = COMPACT_FEATURES):
    """The features as one ordered ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def typed_measures(
    applications: DataFrame,
    key: str = KEY,
    columns: Sequence[str] = MEASURE_COLUMNS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Parse each raw measure to a double and list, in ascending name order,
    the measures whose text is present but unreadable.  ``extra`` columns
    are carried along unchanged."""
    invalid = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & parse_decimal(c).isNull(), F.lit(c)) for c in sorted(columns)])
    )
    return applications.select(
        key,
        *extra,
        *[parse_decimal(c).alias(c) for c in columns],
        invalid.alias("invalid_columns"),
    )
