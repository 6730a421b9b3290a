"""Hard negatives: for each anchor and each of its best matches of the same
label, the rows of other labels that score just below.

Rows are split into groups, anchors too, and every group of anchors meets
every group of rows in a task of its own, so a task holds a fixed amount.
There the rows lie column by column.  An anchor reads the columns in the
order of its own entries, largest first, and adds up partial scores.  The
least and greatest value of each column not yet read bound what a row can
still gain; rows that can no longer reach the wanted range leave the scan.
The scores of those that stay to the end are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import finite, saved
from riskframe.runtime import default_partitions
from riskframe.sources.tables import read_table

POSITIVES = 5  # of each anchor
NEGATIVES = 5  # of each positive
LEAST_PERCENT = 80  # of the positive's score that a negative must reach

GROUP_ROWS = (8_192, 131_072)  # in one task, at least and at most
STEP = 8  # columns read between two looks at the bounds


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; entries that a vector lacks are 0."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = np.zeros((len(sizes), width), np.int64)
    values[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return values


class ColumnStore:
    """The vectors of a group of rows, column by column."""

    def __init__(self, values: np.ndarray, largest: int):
        # The smallest type in which all sums with entries up to ``largest`` are exact.
        bound = max(values.shape[1], 1) * int(np.abs(values).max(initial=1)) * max(largest, 1)
        self.kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        self.columns = np.ascontiguousarray(values.T.astype(self.kind))
        self.least, self.greatest = values.min(0), values.max(0)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, low: float, high: float, best: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(row, score) of those of ``rows`` that score from ``low`` to
        ``high``; with ``best``, rows below that many others may be missing."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.greatest], axis=0)[:, order]
        # What the columns from each place on can still add.
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in ends)
        scores = np.zeros(len(rows), self.kind)
        for at in range(0, len(order), STEP):
            read = order[at : at + STEP]
            values = self.columns[read] if len(rows) == self.columns.shape[1] else self.columns[np.ix_(read, rows)]
            scores += anchor[read].astype(self.kind) @ values
            after = min(at + STEP, len(order))
            if 0 < best < len(rows):
                low = max(low, np.partition(scores, -best)[-best] + least[after])
            stay = (scores >= low - most[after]) & (scores <= high - least[after])
            if not stay.all():
                rows, scores = rows[stay], scores[stay]
        return rows, scores.astype(np.int64)


def in_groups(anchors: DataFrame, rows: DataFrame, find: Callable, result: str) -> DataFrame:
    """All that ``find(anchor, ColumnStore, ids, rows by label)`` yields for
    every anchor and group of rows.

    Both tables have id, label and x; an anchor is a dict of its columns."""
    names = [c.split(" ")[0] for c in result.split(", ")]
    least, most = GROUP_ROWS
    partitions = default_partitions(rows.sparkSession)
    row_groups, anchor_groups = (
        n // min(most, max(least, n // partitions)) + 1 for n in (rows.count(), anchors.count())
    )
    group = lambda groups: F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    every = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    left = anchors.withColumn("_rows", every(row_groups)).withColumn("_anchors", group(anchor_groups))
    right = rows.withColumn("_rows", group(row_groups)).withColumn("_anchors", every(anchor_groups))

    def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            width = max(pc.max(pc.list_value_length(t.column("x"))).as_py() for t in (anchors, rows))
            wanted = matrix(anchors.column("x"), width)
            store = ColumnStore(matrix(rows.column("x"), width), int(np.abs(wanted).max(initial=0)))
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            same = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
            for x, anchor in zip(wanted, anchors.drop_columns(["x"]).to_pylist()):
                out += find(anchor | {"x": x}, store, ids, labels, same)
        columns = zip(*out) if out else [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    keys = ["_rows", "_anchors"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: meet(a.drop_columns(keys), b.drop_columns(keys)), result
    )


def first(found: DataFrame, group: list[str], number: int, score: str, key: str) -> DataFrame:
    """The ``number`` rows of each group with the highest score, ties by
    smaller key, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= number)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the rows that meet the condition ``anchors``.

    A score is the inner product of two vectors of whole numbers.  The
    positives of an anchor are the best other rows of its label.  Each has as
    negatives the best rows of other labels that score at most as high as it
    and at least ``least_percent`` of that.  Ties go to smaller keys.

    Rows without key, label or vector take no part; entries that a shorter
    vector lacks count as 0.  Of anchors with one key, that with the smallest
    label and vector stands; other repeated rows count each time, but never for
    an anchor of the same key.  Positives without negatives, and tables
    without anchors, give no rows.  Other columns are ignored.
    """
    columns = {"id": F.col(key), "label": F.col(label), "x": F.col(vector).cast("array<long>")}
    rows = rows.select(*[c.cast("long").alias(n) if n != "x" else c.alias(n) for n, c in columns.items()], anchors.alias("anchor"))
    rows = saved(rows.where("id is not null and label is not null and x is not null and not exists(x, v -> v is null)"), "negatives-rows")
    chosen = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*")
    chosen, rows = saved(chosen, "negatives-anchors"), rows.drop("anchor")

    def best_of_label(anchor: dict, store: ColumnStore, ids: np.ndarray, labels: np.ndarray, same: dict) -> Iterator[tuple]:
        others = same.get(anchor["label"], np.zeros(0, np.int64))
        found, scores = store.scan(anchor["x"], others[ids[others] != anchor["id"]], -np.inf, np.inf, positives)
        for i in np.lexsort((ids[found], -scores))[:positives]:
            yield anchor["id"], ids[found[i]], scores[i]

    matched = in_groups(chosen, rows, best_of_label, "anchor_id long, positive_id long, positive_score long")
    matched = saved(first(matched, ["anchor_id"], positives, "positive_score", "positive_id"), "negatives-positives")
    ranges = matched.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("rank", "positive_score")).alias("wanted"))

    def just_below(anchor: dict, store: ColumnStore, ids: np.ndarray, labels: np.ndarray, same: dict) -> Iterator[tuple]:
        bounds = [(w["rank"], -(-least_percent * w["positive_score"] // 100), w["positive_score"]) for w in anchor["wanted"]]
        others = np.flatnonzero((labels != anchor["label"]) & (ids != anchor["id"]))
        found, scores = store.scan(anchor["x"], others, min(b for _, b, _ in bounds), max(b for *_, b in bounds))
        order = np.lexsort((ids[found], -scores))
        names, scores = ids[found[order]], scores[order]
        for place, low, high in bounds:
            start, end = np.searchsorted(-scores, [-high, -low + 1])
            for i in range(start, min(end, start + negatives)):
                yield anchor["id"], place, names[i], scores[i]

    below = in_groups(saved(chosen.join(ranges, "id"), "negatives-ranges"), rows, just_below, "anchor_id long, place long, negative_id long, negative_score long")
    below = first(below, ["anchor_id", "place"], negatives, "negative_score", "negative_id")
    places = matched.withColumnRenamed("rank", "place")
    return below.join(places, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Entries become whole 256ths.  Rows whose id is divisible by 7 move to the
    next label, so that labels and vectors agree less than perfectly."""
    rows = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives(rows.select("vec_id", moved.alias("label"), whole.alias("embedding")), F.col("vec_id") % 100 == 0)
