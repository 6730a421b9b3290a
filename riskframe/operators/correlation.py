"""Correlation of many features with a label in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SMALLEST = 1e-9  # a smaller correlation counts as none
ROUNDING = 1e-12  # values that differ by less, as a part of their size, are equal


def label_correlations(rows: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """(feature, pairs, correlation, rank): Pearson correlation of each feature
    with the label over the rows where both have a value.

    Tasks keep a few running moments per feature and merge them, so nothing
    else is shuffled.  The correlation is null for fewer than two pairs and
    where feature or label has only one value.  Rank 1 has the largest absolute
    correlation; ties go by name, nulls come last."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])
    pairs = rows.select(F.col(label).cast("double").alias("y"), F.inline(cells)).where("x is not null and y is not null")
    found = pairs.groupBy("feature").agg(
        F.count(F.lit(1)).alias("pairs"), F.corr("x", "y").alias("r"),
        *[f(c).alias(f"{name}_{c}") for c in "xy" for name, f in (("least", F.min), ("most", F.max))],
    )
    varies = lambda c: F.col(f"most_{c}") - F.col(f"least_{c}") > ROUNDING * F.greatest(F.abs(f"most_{c}"), F.abs(f"least_{c}"))
    size = F.when(F.abs("r") < SMALLEST, 0.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")))
    found = found.select("feature", "pairs", F.when(varies("x") & varies("y"), size).alias("correlation"))
    every = rows.sparkSession.createDataFrame([(c,) for c in features], "feature string").join(found, "feature", "left")
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), "feature")  # one row per feature
    return every.select("feature", F.coalesce("pairs", F.lit(0)).alias("pairs"), "correlation", F.row_number().over(order).cast("int").alias("rank"))
