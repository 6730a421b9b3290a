"""Ordered running totals without sending a whole group to one task.

A plain ``Window.partitionBy(group).orderBy(...)`` puts every row of a
group into one task; a score file with billions of lines would then be
sorted by a single core.  ``running_totals`` instead

1. range-partitions the rows on (group, order keys), so each partition
   holds one contiguous slice of the global order and slices have similar
   sizes whatever the key skew (the order keys must be unique per group);
2. tags each row with its slice and cuts lineage with a reliable
   checkpoint, so later steps and task retries see the same slices;
3. totals each (group, slice), turns those few rows into offsets with a
   small window, and
4. runs the ordered window inside each (group, slice) only, adding the
   offsets.

The result is the exact 1-based position and inclusive running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.runtime import cut_lineage, default_partitions

_SLICE = "_slice"


def _order_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sum_cols: Sequence[str],
    *,
    position_col: str = "position",
    suffix: str = "_cum",
    total_suffix: str = "",
    slices: int | None = None,
) -> DataFrame:
    """Add ``position_col`` (1-based rank in the order, per group) and, for
    each ``sum_cols`` column c, ``c + suffix``: its sum over the rows up to
    and including this one.  With ``total_suffix``, ``c + total_suffix`` is
    its sum over the whole group.

    ``order_cols`` may carry ``.asc()``/``.desc()``; together with the group
    columns they must identify a row, or positions among equal rows are
    arbitrary.
    """
    spark = df.sparkSession
    n = slices or default_partitions(spark)
    orders = [_order_column(c) for c in order_cols]
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group_cols], *orders)
    tagged = cut_lineage(ranged.withColumn(_SLICE, F.spark_partition_id()))

    slice_totals = tagged.groupBy(*group_cols, _SLICE).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    total_cols = [c + total_suffix for c in sum_cols] if total_suffix else []
    offsets = slice_totals.select(
        *group_cols,
        _SLICE,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_s_{c}").over(whole).alias(t) for c, t in zip(sum_cols, total_cols)],
    )
    inside = Window.partitionBy(*group_cols, _SLICE).orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = tagged.join(offsets, [*group_cols, _SLICE], "inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_off_n") + F.row_number().over(Window.partitionBy(*group_cols, _SLICE).orderBy(*orders))).alias(
            position_col
        ),
        *[(F.col(f"_off_{c}") + F.sum(c).over(inside)).alias(c + suffix) for c in sum_cols],
        *total_cols,
    )
    return out
