"""Repeatable row sampling: weighted splits, Bernoulli samples and
majority-class undersampling.

Every draw is a pure function of the row key and a salt
(``keyed_uniform``), never of partitioning, task order or retries, so a
split made twice - or recomputed after an executor is lost - puts every
row on the same side.  Class counts needed for undersampling are computed
with one aggregate and attached as a one-row join, so nothing but the
final model data crosses the shuffle and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import keyed_uniform
from riskframe.operators.metrics import attach_one_row

SPLIT_SALT = "split"
SAMPLE_SALT = "sample"
UNDERSAMPLE_SALT = "undersample"


def split_side(key: str, weights: Sequence[float] = (0.8, 0.2), salt: str = SPLIT_SALT,
               names: Sequence[str] = ("train", "test")) -> Column:
    """The side a row falls on: ``names[i]`` with probability
    ``weights[i] / sum(weights)``, drawn from the row key."""
    if len(weights) != len(names) or not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("one non-negative weight per side is needed")
    total = float(sum(weights))
    u = keyed_uniform(salt, key)
    out = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        out = F.when(u < F.lit(edge), F.lit(name)) if out is None else out.when(u < F.lit(edge), F.lit(name))
    last = F.lit(names[-1])
    return last if out is None else out.otherwise(last)


def split(df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2), salt: str = SPLIT_SALT) -> DataFrame:
    """``df`` with a ``side`` column, 'train' or 'test'."""
    return df.withColumn("side", split_side(key, weights, salt))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, salt: str = SAMPLE_SALT) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.where(keyed_uniform(salt, key) < F.lit(float(fraction)))


def keep_fraction(n_minority: Column, n_majority: Column, share: float) -> Column:
    """Fraction of majority rows to keep so that the majority makes up
    ``share`` of the result: share * n1 / ((1 - share) * n0), capped at 1."""
    f = F.try_divide(F.lit(float(share)) * n_minority.cast("double"), F.lit(1.0 - float(share)) * n_majority.cast("double"))
    return F.least(F.coalesce(f, F.lit(1.0)), F.lit(1.0))


def class_counts(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """One row: ``_n0`` and ``_n1``, the rows labelled 0 and 1."""
    return df.agg(F.count_if(F.col(label) == 0).alias("_n0"), F.count_if(F.col(label) == 1).alias("_n1"))


def undersample_flag(df: DataFrame, key: str, share: float | None, label: str = "TARGET",
                     salt: str = UNDERSAMPLE_SALT, counted: DataFrame | None = None) -> DataFrame:
    """``df`` with a boolean ``kept``: every label-1 row, and each label-0
    row with probability ``keep_fraction``; other labels false.  Classes are
    counted on ``counted`` (default ``df``).  ``share`` None keeps every
    0 and 1 row (no rebalancing)."""
    y = F.col(label)
    if share is None:
        return df.withColumn("kept", y.isin(0, 1))
    counts = class_counts(counted if counted is not None else df, label)
    with_counts = attach_one_row(df, counts)
    f = keep_fraction(F.col("_n1"), F.col("_n0"), share)
    kept = F.when(y == 1, F.lit(True)).when(y == 0, keyed_uniform(salt, key) < f).otherwise(F.lit(False))
    return with_counts.withColumn("kept", kept).drop("_n0", "_n1")


def undersample(df: DataFrame, key: str, share: float | None, label: str = "TARGET",
                salt: str = UNDERSAMPLE_SALT) -> DataFrame:
    """The rows of ``undersample_flag`` that are kept, columns unchanged."""
    return undersample_flag(df, key, share, label, salt).where(F.col("kept")).drop("kept")


def rebalance(df: DataFrame, key: str, share: float | None, weights: Sequence[float] = (0.8, 0.2),
              label: str = "TARGET") -> DataFrame:
    """Split into train and test, then undersample the majority class of
    the train side only (classes counted on that side).  Adds ``side`` and
    ``kept``; test rows are always kept."""
    sided = split(df, key, weights)
    train = sided.where(F.col("side") == "train")
    flagged = undersample_flag(sided, key, share, label, counted=train)
    return flagged.withColumn("kept", F.when(F.col("side") == "test", F.lit(True)).otherwise(F.col("kept")))


def audit(before: DataFrame, after: DataFrame, label: str = "TARGET") -> DataFrame:
    """Class counts before and after undersampling and the majority share
    reached, in percent (4 places)."""
    b = before.agg(
        F.count(F.lit(1)).alias("total_before"),
        F.count_if(F.col(label) == 0).alias("zeros_before"),
        F.count_if(F.col(label) == 1).alias("ones_before"),
    )
    a = after.agg(
        F.count(F.lit(1)).alias("total_after"),
        F.count_if(F.col(label) == 0).alias("zeros_after"),
        F.count_if(F.col(label) == 1).alias("ones_after"),
    )
    return attach_one_row(b, a).select(
        "total_before", "zeros_before", "ones_before", "total_after", "zeros_after", "ones_after",
        F.round(F.try_divide(F.col("zeros_after") * 100.0, F.col("total_after").cast("double")), 4)
        .alias("majority_pct_after"),
    )
