"""How differently the columns of two tables are distributed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import parse_decimal
from riskframe.operators.ranking import running_totals


def compare_columns(left: DataFrame, right: DataFrame, columns: Collection[str], numbers: Collection[str] = ()) -> DataFrame:
    """(column_name, left_missing, right_missing, difference, rank) for each
    column that both tables have.

    ``difference`` is 0 for equal distributions of the non-null values and at
    most 1: for numbers the largest gap between the shares of values up to some
    point, for text half the sum of the gaps between the shares of each value.
    It is null where a table has no value, a missing share where it has no row.
    Text columns in ``numbers`` are read as decimals, other text there is null.

    Equal values are counted on each task before they move, and sorted over all
    tasks, so neither a common value nor a long column lands in one."""

    def cells(df: DataFrame, side: str) -> DataFrame:
        def cell(c: str):
            text = isinstance(df.schema[c].dataType, T.StringType)
            number = parse_decimal(c) if c in numbers else F.lit(None) if text else F.col(c)
            return F.struct(F.lit(c).alias("column_name"), number.cast("double").alias("number"),
                            (F.col(c) if text and c not in numbers else F.lit(None)).cast("string").alias("text"))

        return df.select(F.lit(side).alias("side"), F.inline(F.array(*map(cell, columns))))

    values = cells(left, "left").unionByName(cells(right, "right")).groupBy("column_name", "number", "text")
    values = values.agg(F.count_if(F.col("side") == "left").alias("l"), F.count_if(F.col("side") == "right").alias("r"))
    order = ["number", "text"]
    filled = values.where("number is not null or text is not null")
    run = running_totals(filled, ["column_name"], order, ["l", "r"], total_suffix="_all")
    gap = lambda suffix: F.abs(F.try_divide(f"l{suffix}", "l_all") - F.try_divide(f"r{suffix}", "r_all"))
    different = run.groupBy("column_name").agg(
        F.coalesce(F.max(F.when(F.col("number").isNotNull(), gap("_cum"))), F.sum(F.when(F.col("text").isNotNull(), gap(""))) / 2).alias("difference")
    )
    empty = F.col("number").isNull() & F.col("text").isNull()
    part = lambda c: F.try_divide(F.sum(F.when(empty, F.col(c)).otherwise(0)), F.sum(c))
    missing = values.groupBy("column_name").agg(part("l").alias("left_missing"), part("r").alias("right_missing"))
    every = left.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    every = every.join(missing, "column_name", "left").join(different, "column_name", "left")
    rank = F.row_number().over(Window.orderBy(F.round("difference", 12).desc_nulls_last(), "column_name"))  # one row per column
    return every.select("column_name", "left_missing", "right_missing", "difference", rank.cast("int").alias("rank"))
