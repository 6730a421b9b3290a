"""Streaming keyed counts kept in a checkpoint and published as a table.

A streaming aggregate keeps its running counts in Spark's state store under
the query's checkpoint folder, and the file source records there which input
files each micro-batch took.  After a stop, a restart with the same
checkpoint folder resumes from the last committed batch, so every input row
is counted exactly once.

Each micro-batch adds the keys it changed to a ``LoggedTable``.  A batch that is
replayed after a failure comes from the same committed state and the same files,
so it is skipped if its rows are there.  The current counts are, per key, the row
of the latest batch; snapshots keep the batches that a reader merges few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.logged import LoggedTable, newest


def file_stream(spark: SparkSession, path: str, columns: Sequence[str], files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or file) read as a stream of the given columns.
    The schema is taken from the Parquet footers; ``files_per_batch`` caps
    how many new files one micro-batch takes.  A stream watches a folder, so
    a single file is read as its folder filtered to that file name."""
    static = spark.read.parquet(path)
    schema = static.select(*columns).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    files = static.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        folder = path.rstrip("/")[: -len(name)] or "."
        reader = reader.option("pathGlobFilter", name)
        return reader.parquet(folder).select(*columns)
    return reader.parquet(path).select(*columns)


def run_to_table(aggregate: DataFrame, table_path: str, checkpoint_path: str, keys: Sequence[str]) -> None:
    """Run a streaming aggregate over all input available now and add the
    changed rows of every micro-batch to the table at ``table_path``, which
    belongs to this checkpoint alone."""

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        LoggedTable(batch.sparkSession, table_path).replace_rows(batch, f"batch {batch_id}", keys)

    query = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_rows(spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    return newest(LoggedTable(spark, table_path).rows(), keys).select(*keys, *values)
