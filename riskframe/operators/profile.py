"""Column profiles: missing values, distinct values and table shapes.

Exact distinct counts first count the values of each column within blocks of
rows, so that repeated values shrink at once, and pack them by a hash of the
value, many to a row (null kept).  The packs are dealt over as many tasks as the
tables need, where equal values meet and are added up, then once more per
column.  A task holds one block or its share of the values, however large the
tables are.  One shuffle serves all columns of all tables;
the null value group is counted like any other value, which is exactly
"distinct values plus one when a null is present".

Missing-only profiles need no shuffle of rows at all: one aggregate per
table with a null count per column.

The column list comes from each table's schema (driver metadata, as wide as
the schema), so an empty table still reports all its columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.runtime import default_partitions

PACK = ("table_name", "position", "pack")
KINDS = {"whole": pa.int64(), "number": pa.float64(), "text": pa.string()}  # a value is in one of them
PACKS = 1024  # for each column
BLOCK_BYTES = 32 << 20  # rows whose values are counted together
CELLS_PER_TASK = 4_000_000  # cells whose values one task adds up, all different at worst
PROFILE_COLUMNS = ("ordinal", "table_name", "column_name", "position", "unique_count", "missing_values", "percentage")


def value_text(df: DataFrame, name: str) -> Column:
    """A column's value as text for exact distinct counting: text as stored,
    numbers by value (negative zero folded into zero), nested values as
    JSON."""
    field = df.schema[name]
    c = F.col(f"`{name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def schema_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, position) for every column of every table."""
    rows = [(t, c, i + 1) for t, df in tables.items() for i, c in enumerate(df.columns)]
    schema = "table_name string, column_name string, position int"
    return spark.createDataFrame(rows, schema)


def packs_of(values: pa.Array) -> np.ndarray:
    """The pack of each value; equal values have the same one everywhere."""
    plain = values.fill_null("" if pa.types.is_string(values.type) else 0).to_numpy(zero_copy_only=False)
    if pa.types.is_floating(values.type):
        plain = np.where(np.isnan(plain), np.nan, plain + 0.0)  # one NaN and one zero
    return (pd.util.hash_array(plain, categorize=False) % PACKS).astype(np.uint16)


def value_counts(table: str, df: DataFrame) -> DataFrame:
    """(table_name, position, pack, whole, number, text, n): lists of the
    values of each column and of how often they occur, null included.  A value
    comes once for each block of rows that has it, so the counts of equal values
    are still to be added up."""
    whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

    def plain(name: str) -> Column:
        kind = df.schema[name].dataType
        if isinstance(kind, whole):
            return F.col(f"`{name}`").cast("long")
        return F.col(f"`{name}`") if isinstance(kind, T.DoubleType) else value_text(df, name)

    block_bytes = BLOCK_BYTES

    def counted(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, column in enumerate(pa.Table.from_batches(block).columns):
            found = column.value_counts()
            packs = packs_of(found.field(0))
            order = np.argsort(packs, kind="stable")
            used, starts = np.unique(packs[order], return_index=True)
            ends = pa.array([*starts, len(order)], pa.int32())
            values, n = found.field(0).take(pa.array(order)), found.field(1).take(pa.array(order)).cast(pa.int32())
            lists = {k: pa.ListArray.from_arrays(ends, values) if values.type == t else pa.nulls(len(used), pa.list_(t)) for k, t in KINDS.items()}
            position = pa.repeat(pa.scalar(i + 1, pa.int32()), len(used))
            yield pa.RecordBatch.from_pydict({"position": position, "pack": pa.array(used, pa.int32()), **lists, "n": pa.ListArray.from_arrays(ends, n)})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            block.append(pa.RecordBatch.from_struct_array(batch.column(0)))
            size += batch.nbytes
            if size >= block_bytes:
                yield from counted(block)
                block, size = [], 0
        if block:
            yield from counted(block)

    # As one column: with a new name for each, planning a filter over many columns takes time exponential in their number.
    cells = df.select(F.struct(*[plain(c).alias(f"c{i}") for i, c in enumerate(df.columns)]).alias("cells"))
    found = cells.mapInArrow(
        count, "position int, pack int, whole array<long>, number array<double>, text array<string>, n array<int>"
    )
    return found.select(F.lit(table).alias("table_name"), "*")


def cell_count(tables: Mapping[str, DataFrame]) -> int:
    """Rows times columns, over all tables."""
    cells = [df.agg((F.count(F.lit(1)) * len(df.columns)).alias("cells")) for df in tables.values()]
    return reduce(DataFrame.unionByName, cells).agg(F.sum("cells")).head()[0]


def dealt_by_value(values: DataFrame, cells: int) -> DataFrame:
    """Equal values in one task, and more tasks for more cells."""
    return values.repartition(max(default_partitions(values.sparkSession), -(-cells // CELLS_PER_TASK)), *PACK)


def value_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, position, value, n) with one row for each value of each
    column, as text, null included."""
    counted = reduce(DataFrame.unionByName, [value_counts(t, df) for t, df in tables.items()])
    packed = dealt_by_value(counted, cell_count(tables)).select("*", F.posexplode("n").alias("_at", "_n"))
    single = packed.select(*PACK, *[F.get(k, F.col("_at")).alias(k) for k in KINDS], "_n")
    totals = single.groupBy(*PACK, *KINDS).agg(F.sum("_n").alias("n"))
    value = F.coalesce("text", F.col("whole").cast("string"), value_text(totals, "number"))
    return totals.select("table_name", "position", value.alias("value"), "n")


def column_counts(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """(table_name, position, unique_count, missing_values, rows) for each
    column that has rows; ``rows`` is the table's row count, taken from the
    same pass.  ``unique_count`` is null when ``distinct`` is off."""
    if distinct:
        return value_totals(tables).groupBy("table_name", "position").agg(
            F.count(F.lit(1)).alias("unique_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("missing_values"),
            F.sum("n").cast("long").alias("rows"),
        )
    parts = []
    for t, df in tables.items():
        aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)]
        row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        cells = F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.col(f"m{i}").alias("missing_values"), F.col("_rows").alias("rows"))
            for i in range(len(df.columns))
        ])
        parts.append(row.select(F.lit(t).alias("table_name"), F.inline(cells)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("unique_count", F.lit(None).cast("long"))


def rank_profile(rows: DataFrame) -> DataFrame:
    """Add ``ordinal``: 1-based rank by table name (binary), missing values
    ascending, then position.  One row per column of the profiled tables,
    so the single ordered window stays as small as the schemas."""
    w = Window.orderBy("table_name", "missing_values", "position")
    return rows.withColumn("ordinal", F.row_number().over(w)).select(*PROFILE_COLUMNS)


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """One ranked row per table and column: position, unique_count (null
    counted once; null everywhere when ``distinct`` is off), missing_values
    and percentage = 100 * missing / rows (2 places, null for no rows)."""
    columns = schema_columns(spark, tables)
    counts = column_counts(tables, distinct)
    # Every column of a table carries the same row count; a table without
    # rows has no counts at all and gets 0.
    rows = F.max("rows").over(Window.partitionBy("table_name"))
    joined = (
        columns.join(counts, ["table_name", "position"], "left")
        .withColumn("rows", F.coalesce(rows, F.lit(0)))
        .select(
            "table_name",
            "column_name",
            "position",
            F.when(F.col("rows") > 0, F.col("unique_count")).otherwise(
                F.lit(0) if distinct else F.lit(None)
            ).cast("long").alias("unique_count"),
            F.coalesce(F.col("missing_values"), F.lit(0)).cast("long").alias("missing_values"),
            F.round(F.try_divide(F.coalesce(F.col("missing_values"), F.lit(0)) * 100.0, F.col("rows").cast("double")), 2)
            .alias("percentage"),
        )
    )
    return rank_profile(joined)


def approx_profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sketch_bits: int = 14) -> DataFrame:
    """Like ``profile_tables`` but distinct counts come from theta sketches:
    one aggregate per table, which reads it once and shuffles one sketch per
    column and task.  A sketch is exact up to ``2 ** sketch_bits`` values;
    beyond, its usual error is ``2 ** (-sketch_bits / 2)``, 0.8% by default."""
    counts = None
    for t, df in tables.items():
        aggs = []
        for i, c in enumerate(df.columns):
            # Sketches skip empty text, so every value gets a character in front.
            value = F.concat(F.lit("="), value_text(df, c))
            aggs += [F.theta_sketch_agg(value, sketch_bits).alias(f"s{i}"), F.count(F.col(f"`{c}`")).alias(f"n{i}")]
        cells = F.array(*[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.theta_sketch_estimate(f"s{i}").cast("double").alias("stored"),
                (F.col("rows") - F.col(f"n{i}")).alias("missing_values"),
                F.col("rows"),
            )
            for i in range(len(df.columns))
        ])
        part = df.agg(F.count(F.lit(1)).alias("rows"), *aggs).select(F.lit(t).alias("table_name"), F.inline(cells))
        counts = part if counts is None else counts.unionByName(part)
    missing = F.col("missing_values")
    return schema_columns(spark, tables).join(counts, ["table_name", "position"]).select(
        "table_name",
        "column_name",
        "position",
        "missing_values",
        F.round(F.try_divide(missing * 100.0, F.col("rows").cast("double")), 2).alias("percentage"),
        (F.col("stored") + F.when(missing > 0, 1.0).otherwise(0.0)).alias("approx_unique_count"),
    )


def complete_columns(profile: DataFrame) -> DataFrame:
    """Per table: columns with no null at all, and all columns."""
    return profile.groupBy("table_name").agg(
        F.count_if(F.col("missing_values") == 0).alias("complete_features"),
        F.count(F.lit(1)).cast("int").alias("column_count"),
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, column count and column names in table order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for t, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head_rows(df: DataFrame, n: int = 299) -> DataFrame:
    """The first ``n`` rows ordered by every column in table order,
    ascending, nulls first (text in binary order).  Runs as a per-task top-n
    followed by a merge of at most n rows per task."""
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).limit(n)


def ranked_head(df: DataFrame, n: int = 299) -> DataFrame:
    """``head_rows`` with ``rank`` 1..n; the window sees at most n rows."""
    head = head_rows(df, n)
    w = Window.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns])
    return head.withColumn("rank", F.row_number().over(w))


def class_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Rows per label among 0 and 1 and their percent of those rows."""
    y = F.col(label)
    counts = df.agg(F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1"))
    rows = counts.select(
        F.inline(F.array(
            F.struct(F.lit(0).alias(label), F.col("n0").alias("rows"), (F.col("n0") + F.col("n1")).alias("_all")),
            F.struct(F.lit(1).alias(label), F.col("n1").alias("rows"), (F.col("n0") + F.col("n1")).alias("_all")),
        ))
    )
    return rows.where(F.col("rows") > 0).select(
        label, "rows", F.round(F.col("rows") * 100.0 / F.col("_all"), 2).alias("pct")
    )


def category_share(df: DataFrame, column: str) -> DataFrame:
    """Rows per stored value of ``column`` (null included) and their
    unrounded percent of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    from riskframe.operators.metrics import attach_one_row

    return attach_one_row(counts, total).select(column, "rows", (F.col("rows") * 100.0 / F.col("_all")).alias("pct"))
