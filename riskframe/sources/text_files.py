"""Plain text sinks and readers that keep line order.

Spark writes a sorted DataFrame as numbered part files, each holding one
contiguous slice of the order.  ``read_numbered_lines`` recovers the line
numbers of such a folder without gathering it: the order key is (part file,
block offset, position within the block), and the 1-based line number comes
from ``running_totals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.ranking import running_totals


def write_lines(lines: DataFrame, path: str, order_cols=None) -> None:
    """Write a one-column string DataFrame as text, one line per row, to
    a new folder.  With ``order_cols`` the lines are written in
    that order across the numbered part files."""
    df = lines
    if order_cols:
        df = df.orderBy(*order_cols)
        df = df.select(df.columns[0]) if len(df.columns) > 1 else df
    df.write.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) for every line of a text folder written in order."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = running_totals(raw.withColumn("_one", F.lit(1)), [], ["_file", "_block", "_seq"], ["_one"],
                              position_col="line_no")
    return numbered.select(F.col("line_no").cast("long").alias("line_no"), "line")


def rows_as_json_lines(df: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Each row as one JSON object text line (``line``)."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias("line"))
