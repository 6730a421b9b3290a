"""Jobs that keep stored results current as new row batches arrive.

Both keep their result in a ``LoggedTable``: a batch writes rows in proportion
to its own size and is recorded, so applying it again changes nothing.

* ``refresh_feature_table`` recomputes the compact features only for the
  applicants that the new batch touches (new applications or new credit
  rows) and adds them to the log; the newest row of an applicant counts.  A
  touched applicant's features depend on all of its credit rows, so those keys
  are recomputed from the full tables, restricted to them by semi-joins.
* ``apply_profile_batch`` logs the values of the batch and counts those that no
  earlier batch had.  Earlier values are looked up, never written again, and
  each column's counts are kept beside them, so that the profile needs only the
  counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features as FT
from riskframe.operators import profile as P
from riskframe.operators.history import KEY, restrict_to_keys
from riskframe.sources.logged import VERSION, LoggedTable, newest

FEATURE_COLUMNS = (*FT.COMPACT_FEATURES, FT.LABEL, KEY)
VALUE = ["table_name", "position", "value"]


def refresh_feature_table(
    spark: SparkSession,
    root: str,
    applications: DataFrame,
    history: DataFrame,
    new_applications: DataFrame,
    new_history: DataFrame,
    batch_id: str,
) -> DataFrame:
    """Upsert the labelled compact features stored under ``root`` after a
    batch of new rows.

    ``applications`` and ``history`` are the tables with the batch already
    appended; ``new_applications`` and ``new_history`` are the batch alone.
    The first call (nothing stored yet) with every row as the batch builds
    the table.  Returns the stored table after the refresh.
    """
    table = LoggedTable(spark, root)
    if not table.has_batch(batch_id):
        touched = new_applications.select(KEY).unionByName(new_history.select(KEY)).distinct()
        recomputed = FT.compact_features(restrict_to_keys(applications, touched), restrict_to_keys(history, touched))
        table.replace_rows(recomputed.select(*FEATURE_COLUMNS), batch_id, [KEY])
    return newest(table.rows(), [KEY])


def batch_counts(own: DataFrame, earlier: DataFrame) -> DataFrame:
    """(table_name, position, unique_count, missing_values, rows) of a batch
    with the values ``own``; ``unique_count`` leaves out ``earlier`` values."""
    column = ["table_name", "position"]
    missing = F.when(F.col("value").isNull(), F.col("n")).otherwise(0)
    counts = own.groupBy(*column).agg(F.count(F.lit(1)).alias("all"), F.sum(missing).alias("missing_values"), F.sum("n").alias("rows"))
    # A small batch is sent to the tasks that read the earlier values, which stay where they are.
    e, o = earlier.select(*VALUE).alias("e"), own.select(*VALUE).alias("o")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"o.{c}")) if c == "value" else F.col(f"e.{c}") == F.col(f"o.{c}") for c in VALUE]
    known = e.join(o, same, "left_semi").distinct().groupBy(*column).agg(F.count(F.lit(1)).alias("known"))
    unique = F.col("all") - F.coalesce("known", F.lit(0))
    return counts.join(known, column, "left").select(*column, unique.alias("unique_count"), "missing_values", "rows")


def profile_from_counts(counts: DataFrame) -> DataFrame:
    """The ranked column profile from the counts of all batches."""
    columns = counts.groupBy("table_name", "column_name", "position").agg(
        *[F.sum(c).alias(c) for c in ("unique_count", "missing_values", "rows")]
    )
    share = F.round(F.try_divide(F.col("missing_values") * 100.0, F.col("rows").cast("double")), 2)
    return P.rank_profile(columns.withColumn("percentage", share))


def apply_profile_batch(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame], batch_id: str
) -> DataFrame:
    """Add a batch of appended rows (any subset of tables) to the profile
    state under ``root`` and return the ranked profile of all rows so far."""
    values, counts = LoggedTable(spark, f"{root}/values"), LoggedTable(spark, f"{root}/counts")
    if not values.has_batch(batch_id):
        values.append(P.value_totals(tables), batch_id)
    if not counts.has_batch(batch_id):  # they follow from the stored values, also after a stop in between
        version = values.version(batch_id)
        own = batch_counts(values.rows(batch_id), values.rows().where(F.col(VERSION) < version))
        # Columns of a table without rows are known too.
        counts.append(P.schema_columns(spark, tables).join(own, ["table_name", "position"], "left").fillna(0).coalesce(1), batch_id)
    return profile_from_counts(counts.rows())
