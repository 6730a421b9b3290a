"""Profile report sinks and readers.

The nested report keeps one JSON object per table: a map from column name to
its counts, plus the number of complete columns.  Each map holds one entry
per column of one table, so it is as small as that table's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS_TYPE = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("unique_count", T.LongType()),
    T.StructField("missing_values", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
])

NESTED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("columns", T.MapType(T.StringType(), COUNTS_TYPE)),
    T.StructField("complete_features", T.LongType()),
])


def nested_profile(profile: DataFrame) -> DataFrame:
    """One row per table: column map and complete-column count."""
    entry = F.struct(
        F.col("column_name"),
        F.struct(
            F.col("position").cast("int").alias("position"),
            F.col("unique_count").cast("long").alias("unique_count"),
            F.col("missing_values").cast("long").alias("missing_values"),
            F.col("percentage").cast("double").alias("percentage"),
        ),
    )
    return profile.groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(entry)).alias("columns"),
        F.count_if(F.col("missing_values") == 0).alias("complete_features"),
    )


def write_nested_profile(profile: DataFrame, path: str) -> None:
    """Write the nested report as JSON lines to a new folder."""
    nested_profile(profile).write.option("ignoreNullFields", "false").json(path)


def read_nested_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a nested report back as one row per table and column."""
    nested = spark.read.schema(NESTED_SCHEMA).json(path)
    flat = nested.select("table_name", F.explode("columns").alias("column_name", "c"))
    return flat.select(
        "table_name",
        "column_name",
        F.col("c.position").alias("position"),
        F.col("c.unique_count").alias("unique_count"),
        F.col("c.missing_values").alias("missing_values"),
        F.col("c.percentage").alias("percentage"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV files in a new folder."""
    (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Header CSV folder; every column text unless a schema is given, and an
    empty field is null."""
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
