"""Loading the credit tables from header CSV files."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.features import MEASURE_COLUMNS
from riskframe.operators.profile import column_counts, schema_columns
from riskframe.runtime import output_dir
from riskframe.sources.csv_tables import UNREADABLE, scan_csv_table
from riskframe.sources.tables import read_table, table_path

# Columns whose numbers arrive as raw text.
NUMBER_COLUMNS = {
    "application_train": MEASURE_COLUMNS,
    "application_test": MEASURE_COLUMNS,
    "pos_cash_balance": ("CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE"),
}


def import_csv_tables(
    spark: SparkSession,
    csv_dir: str,
    schemas: Mapping[str, T.StructType],
    numbers: Mapping[str, Collection[str]] = NUMBER_COLUMNS,
    out: str | None = None,
) -> DataFrame:
    """Type the tables ``<csv_dir>/<table>.csv`` and report each column: its
    rows, nulls, unreadable cells (null too) and distinct values.

    ``<out>/tables`` then serves as the data folder of every other job, and
    ``<out>/quarantine`` holds the rows with unreadable cells and their text;
    neither may exist before.  Repeated rows all count; a table without rows
    reports zeros.
    """
    out = out or output_dir(spark, "import_csv_tables")
    tables, lost = {}, None
    for name, schema in schemas.items():
        rows = scan_csv_table(spark, f"{csv_dir}/{name}.csv", schema, numbers.get(name, ()))
        rows.drop(UNREADABLE).write.parquet(table_path(f"{out}/tables", name))
        rows.where(F.col(UNREADABLE).isNotNull()).write.parquet(table_path(f"{out}/quarantine", name))
        tables[name] = read_table(spark, f"{out}/tables", name)
        cells = read_table(spark, f"{out}/quarantine", name).select(F.lit(name).alias("table_name"), F.inline(UNREADABLE))
        lost = cells if lost is None else lost.union(cells)
    lost = lost.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("unreadable_values"))
    counts = column_counts(tables).withColumn("unique_values", F.col("unique_count") - F.when(F.col("missing_values") > 0, 1).otherwise(0))
    report = schema_columns(spark, tables).join(counts, ["table_name", "position"], "left").join(lost, ["table_name", "column_name"], "left")
    numbers_of = ["rows", "missing_values", "unreadable_values", "unique_values"]
    return report.select("table_name", "column_name", "position", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers_of])
