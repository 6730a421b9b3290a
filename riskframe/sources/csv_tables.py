"""Typed tables from header CSV files.

Every cell is read as text first and then typed.  A cell that does not read as
its column's type becomes null, and its text is kept beside the row instead of
being lost or stopping the job.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import parse_decimal

# Quotes inside a field are doubled; white space belongs to the field.
FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
UNREADABLE = "unreadable"


def write_csv_table(df: DataFrame, path: str) -> None:
    """Header CSV files; null and empty text become an empty field, and any
    other text can be read back exactly."""
    df.write.options(**FORMAT).option("quoteAll", True).csv(path)


def scan_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, numbers: Collection[str] = (), line_breaks: bool = True
) -> DataFrame:
    """The columns of ``schema``, and ``unreadable``: the name and text of each
    cell that does not read as its type, null for most rows.

    Columns named in ``numbers`` hold decimal text, perhaps with blanks around
    it, and become doubles whatever type the schema gives.  An empty field is
    null.  A header with other names than the schema's stops the job.  Files
    with line breaks inside fields cannot be split between tasks; without such
    fields, ``line_breaks=False`` reads large files in parallel.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text).options(**FORMAT, enforceSchema=False, multiLine=line_breaks).csv(path)

    def typed(field: T.StructField) -> Column:
        cell = F.col(f"_text.`{field.name}`")
        if field.name in numbers:
            return parse_decimal(cell)
        return cell if isinstance(field.dataType, T.StringType) else cell.try_cast(field.dataType)

    rows = raw.select(F.struct(*[F.col(f"`{c}`") for c in raw.columns]).alias("_text"))
    rows = rows.select(*[typed(f).alias(f.name) for f in schema.fields], "_text")
    lost = [
        F.when(F.col(f"`{f.name}`").isNull() & F.col(f"_text.`{f.name}`").isNotNull(),
               F.struct(F.lit(f.name).alias("column_name"), F.col(f"_text.`{f.name}`").alias("text")))
        for f in schema.fields
    ]
    return rows.select(*[F.col(f"`{f.name}`") for f in schema.fields], F.array_compact(F.array(*lost)).alias(UNREADABLE)).withColumn(
        UNREADABLE, F.when(F.size(UNREADABLE) > 0, F.col(UNREADABLE))
    )
