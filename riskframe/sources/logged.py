"""A Parquet table kept as a log of batches.

Layout under ``root``:

* ``data/version=<n>/attempt=<id>/``: the rows that one batch wrote;
* ``applied/``: one row per applied batch, ``(batch_id, version, attempt,
  snapshot)``.

A batch writes its own rows and nothing else, however large the table is.  It
is recorded after its rows are written, so a job that dies half way leaves the
table as it was; running it again redoes the batch under a new attempt id, and
the unrecorded attempt is never read.  A batch that is already recorded is
skipped, which makes reruns change nothing.

A snapshot folds all batches before it into one, and readers start from the
latest.  Nothing is ever deleted: earlier rows stay until the owner prunes them.
One job at a time writes to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"
RECORD = "batch_id string, version long, attempt string, snapshot boolean"
SNAPSHOT_AFTER = 50  # batches that a reader has to merge at most


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows with equal keys, the one that was written last."""
    columns = [c for c in rows.columns if c != VERSION]
    named = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    return rows.groupBy(*named).agg(F.max_by(F.struct(*columns), VERSION).alias("row")).select("row.*")


class LoggedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _applied(self) -> DataFrame:
        try:
            return self.spark.read.schema(RECORD).parquet(f"{self.root}/applied")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RECORD)

    def has_batch(self, batch_id: str) -> bool:
        return not self._applied().where(F.col("batch_id") == batch_id).isEmpty()

    def version(self, batch_id: str) -> int:
        """The place of an applied batch in the log."""
        return self._applied().where(F.col("batch_id") == batch_id).agg(F.min(VERSION)).head()[0]

    def live(self) -> list:
        """What readers need: the latest snapshot and the batches after it."""
        applied = self._applied()
        last = applied.agg(F.max(F.when(F.col("snapshot"), F.col(VERSION)))).head()[0]
        return applied.where(F.col(VERSION) >= (last or 0)).orderBy(VERSION).collect()

    def rows(self, batch_id: str | None = None) -> DataFrame | None:
        """All live rows with their ``version``, or those of one batch; None
        before the first."""
        chosen = self.live() if batch_id is None else self._applied().where(F.col("batch_id") == batch_id).collect()
        paths = [f"{self.root}/data/{VERSION}={r.version}/attempt={r.attempt}" for r in chosen]
        return self.spark.read.option("basePath", f"{self.root}/data").parquet(*paths).drop("attempt") if paths else None

    def append(self, rows: DataFrame, batch_id: str, snapshot: bool = False) -> None:
        """Write ``rows`` and record the batch; a snapshot replaces all rows
        before it."""
        version = (self._applied().agg(F.max(VERSION)).head()[0] or 0) + 1
        attempt = "a" + uuid.uuid4().hex  # never read as a number by partition discovery
        rows.write.parquet(f"{self.root}/data/{VERSION}={version}/attempt={attempt}")
        record = self.spark.createDataFrame([(batch_id, version, attempt, snapshot)], RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/applied")

    def replace_rows(self, rows: DataFrame, batch_id: str, keys: Sequence[str]) -> None:
        """Append a batch whose rows replace earlier ones with the same keys,
        and fold the log into a snapshot when it has grown long."""
        if not self.has_batch(batch_id):
            self.append(rows, batch_id)
            if len(self.live()) > SNAPSHOT_AFTER:
                self.append(newest(self.rows(), keys), f"snapshot after {batch_id}", snapshot=True)
