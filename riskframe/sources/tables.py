"""Loading the credit tables.

The tables are Parquet; each is addressed as ``<data_dir>/<name>.parquet``
(a file or a folder of part files).  Only ``spark.read`` is used, so column
pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight credit tables, in the order reports list them.
CREDIT_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=CREDIT_TABLES) -> dict[str, DataFrame]:
    """Several tables by name, in the given order."""
    return {name: read_table(spark, data_dir, name) for name in names}
