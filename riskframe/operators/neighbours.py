"""Exact and approximate k-nearest-neighbour search without comparing all
pairs.

Candidates are cut into the leaves of a k-d tree whose splits come from a
small sample (like the range bounds of a sort).  Each query is first
compared with its own leaf (and the closest others, where that one holds
fewer than k); the k-th distance found there bounds how far its true
neighbours can be.  A second pass sends the query to every
leaf whose box lies within that bound and keeps the k nearest of all
candidates seen.  Any candidate outside those leaves is at least as far as
the bound, so the result is exact, ties included (ties go to the smaller
id).  The approximate search stops after the first pass.

Skew is bounded twice: identical vectors are collapsed to their k smallest
ids before the tree is built (only those can ever be chosen), and leaves
are split on the widest dimension, so a leaf holds about ``N / leaves``
candidates whatever the key distribution.  Leaves keep their size as the candidates
grow, so a query meets about as many of them at any scale.  The tree is held
on the driver and in each task, with a few sampled vectors for each leaf:
one candidate in 250 with the default leaf size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import any_null
from riskframe.runtime import cut_lineage, default_partitions

K = 5
SAMPLE_ROWS = 20_000
LEAF_ROWS = 2_000
SAMPLES_PER_LEAF = 8
DUPLICATE_SALTS = 32
# Queries that walk the tree together.
WALK_ROWS = 1_000
# Queries of one leaf that a task answers, and pairs that it compares at once.
PART_ROWS = 5_000
PAIRS_AT_ONCE = 1_000_000

# The tree walks below run inside Python tasks; shipping this module's
# functions with the task means executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KdTree:
    """Median splits on the widest dimension, as flat arrays so a batch of
    points walks the tree with vectorised numpy steps."""

    def __init__(self, dims: int):
        self.dims = dims
        self.split_dim: list[int] = []
        self.split_val: list[float] = []
        self.left: list[int] = []
        self.right: list[int] = []
        self.leaf: list[int] = []
        self.lo: list[np.ndarray] = []
        self.hi: list[np.ndarray] = []

    def _node(self, lo: np.ndarray, hi: np.ndarray) -> int:
        self.lo.append(lo)
        self.hi.append(hi)
        for a, v in ((self.split_dim, -1), (self.split_val, 0.0), (self.left, -1), (self.right, -1), (self.leaf, -1)):
            a.append(v)
        return len(self.leaf) - 1

    @classmethod
    def build(cls, points: np.ndarray, leaves: int) -> KdTree:
        tree = cls(points.shape[1])
        leaf_size = max(1, int(np.ceil(len(points) / max(1, leaves))))
        lo = np.full(tree.dims, -np.inf)
        hi = np.full(tree.dims, np.inf)
        stack, found = [(tree._node(lo, hi), points, lo, hi)], 0
        while stack:
            node, pts, lo, hi = stack.pop()
            spread = pts.max(axis=0) - pts.min(axis=0) if len(pts) else np.zeros(tree.dims)
            if len(pts) <= leaf_size or not np.any(spread > 0):
                tree.leaf[node], found = found, found + 1
                continue
            d = int(np.argmax(spread))
            col = pts[:, d]
            val = float(np.median(col))
            if not np.any(col < val):
                val = float(np.min(col[col > col.min()]))
            tree.split_dim[node], tree.split_val[node] = d, val
            lhi, rlo = hi.copy(), lo.copy()
            lhi[d], rlo[d] = val, val
            left, right = tree._node(lo, lhi), tree._node(rlo, hi)
            tree.left[node], tree.right[node] = left, right
            stack.append((left, pts[col < val], lo, lhi))
            stack.append((right, pts[col >= val], rlo, hi))
        return tree

    def arrays(self) -> dict[str, np.ndarray]:
        return {
            "split_dim": np.array(self.split_dim, dtype=np.int64),
            "split_val": np.array(self.split_val, dtype=np.float64),
            "left": np.array(self.left, dtype=np.int64),
            "right": np.array(self.right, dtype=np.int64),
            "leaf": np.array(self.leaf, dtype=np.int64),
            "lo": np.array(self.lo, dtype=np.float64),
            "hi": np.array(self.hi, dtype=np.float64),
        }


def leaf_of(tree: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Leaf number of each row of ``x``."""
    node = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    while True:
        inner = tree["leaf"][node] < 0
        if not inner.any():
            return tree["leaf"][node]
        d = tree["split_dim"][node[inner]]
        go_left = x[rows[inner], d] < tree["split_val"][node[inner]]
        node[inner] = np.where(go_left, tree["left"][node[inner]], tree["right"][node[inner]])


def near_leaves(tree: dict[str, np.ndarray], x: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf whose box is within ``bound`` of the row.
    The walk enters only boxes within the bound."""
    row, node, found = np.arange(len(x)), np.zeros(len(x), dtype=np.int64), []
    while len(row):
        gap = np.maximum(np.clip(tree["lo"][node] - x[row], 0, None), np.clip(x[row] - tree["hi"][node], 0, None))
        near = np.sqrt((gap * gap).sum(axis=1)) <= bound[row]
        row, node = row[near], node[near]
        leaf = tree["leaf"][node]
        found.append((row[leaf >= 0], leaf[leaf >= 0]))
        row, node = row[leaf < 0], node[leaf < 0]
        row, node = np.concatenate([row, row]), np.concatenate([tree["left"][node], tree["right"][node]])
    return np.concatenate([r for r, _ in found] or [row]), np.concatenate([f for _, f in found] or [node])


def helpers(tree: dict[str, np.ndarray], sizes: np.ndarray, k: int) -> dict[int, list[int]]:
    """For each leaf with fewer than ``k`` candidates, the closest other
    leaves that together with it hold ``k``, or all if there are fewer."""
    nodes = np.flatnonzero(tree["leaf"] >= 0)
    nodes = nodes[np.argsort(tree["leaf"][nodes])]
    lo, hi = tree["lo"][nodes], tree["hi"][nodes]
    out = {}
    for leaf in np.flatnonzero(sizes < k):
        gap = np.maximum(np.clip(lo - hi[leaf], 0, None), np.clip(lo[leaf] - hi, 0, None))
        order = np.argsort((gap * gap).sum(axis=1), kind="stable")
        order = order[(order != leaf) & (sizes[order] > 0)]
        enough = np.searchsorted(np.cumsum(sizes[order]), k - sizes[leaf]) + 1
        out[int(leaf)] = order[:enough].tolist()
    return out


def _features(pdf: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return pdf[list(columns)].to_numpy(dtype=np.float64)


def with_leaf(df: DataFrame, tree: dict[str, np.ndarray], columns: Sequence[str]) -> DataFrame:
    """``df`` plus ``_leaf``, the tree leaf each row falls in."""
    schema = T.StructType(df.schema.fields + [T.StructField("_leaf", T.LongType())])
    cols = list(columns)

    def assign(batches):
        for pdf in batches:
            yield pdf.assign(_leaf=leaf_of(tree, _features(pdf, cols)))

    return df.mapInPandas(assign, schema)


def visits(queries: DataFrame, tree: dict[str, np.ndarray], columns: Sequence[str]) -> DataFrame:
    """(query_id, _leaf) for every leaf whose box is within the query's
    bound ``_bound`` (inclusive, so candidates tying the bound are seen)."""
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("_leaf", T.LongType())])
    cols = list(columns)

    def expand(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = _features(pdf, cols)
            ids = pdf["query_id"].to_numpy()
            bound = pdf["_bound"].to_numpy(dtype=np.float64)
            slack = np.where(np.isfinite(bound), bound * 1e-9 + 1e-12, 0.0)
            for start in range(0, len(x), WALK_ROWS):
                part = slice(start, start + WALK_ROWS)
                q, leaf = near_leaves(tree, x[part], bound[part] + slack[part])
                yield pd.DataFrame({"query_id": ids[part][q], "_leaf": leaf})

    return queries.select("query_id", "_bound", *cols).mapInPandas(expand, schema)


def distinct_vectors(candidates: DataFrame, columns: Sequence[str], k: int = K) -> DataFrame:
    """Candidates with at most ``k`` rows per identical vector (the smallest
    ids: no other copy can ever be among the k nearest).  A salted first
    round splits a heavily repeated vector over many tasks."""
    salt = F.pmod(F.xxhash64("neighbor_id"), F.lit(DUPLICATE_SALTS))
    first = Window.partitionBy(*columns, salt.alias("_salt")).orderBy("neighbor_id")
    pre = candidates.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    second = Window.partitionBy(*columns).orderBy("neighbor_id")
    return pre.withColumn("_r", F.row_number().over(second)).where(F.col("_r") <= k).drop("_r")


def closest(x: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``x``, row of ``points``, distance) of the ``k`` closest points
    of each row, closest first; ties go to earlier points."""
    total = np.zeros((len(x), len(points)))
    for i in range(x.shape[1]):
        gap = x[:, i, None] - points[None, :, i]
        total += gap * gap
    distance = np.sqrt(total)
    bound = np.partition(distance, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1, None]
    row, point = np.nonzero(~(distance > bound))
    found = distance[row, point]
    order = np.lexsort((found, row))
    order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    return row[order], point[order], found[order]


def nearest_in_leaves(queries: DataFrame, candidates: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """(query_id, neighbor_id, neighbor_label, distance): for each query and
    each leaf it is sent to, the ``k`` nearest candidates there.

    The queries of a leaf are dealt in parts, each with its own copy of the
    leaf's candidates.  A task holds the candidates of one leaf and compares
    them with a few queries at a time, so pairs are never stored."""
    cols, pairs_at_once = list(columns), PAIRS_AT_ONCE
    parts = queries.groupBy("_leaf").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("_parts"))
    tasks = max(default_partitions(queries.sparkSession), parts.agg(F.sum("_parts")).head()[0] or 0)
    numbers = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]
    asked = queries.join(parts, "_leaf").select(
        "_leaf", F.pmod(F.xxhash64("query_id"), "_parts").cast("int").alias("_part"), F.lit(True).alias("_asks"), "query_id", *numbers
    )
    copies = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    held = candidates.join(parts, "_leaf").select("_leaf", copies, F.lit(False).alias("_asks"), "neighbor_id", "neighbor_label", *numbers)
    rows = asked.unionByName(held, allowMissingColumns=True).repartition(tasks, "_leaf", "_part")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = points = others = None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("_leaf", "_part", "_asks")])
            x = np.column_stack([batch.column(f"_x{i}").to_numpy(zero_copy_only=False) for i in range(len(cols))])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start == end:
                    continue
                if group != tuple(keys[start, :2]):
                    group, points, others = tuple(keys[start, :2]), x[:0], batch.slice(0, 0)
                if not keys[start, 2]:  # a leaf's candidates come before its queries
                    points = np.concatenate([points, x[start:end]])
                    others = pa.concat_batches([others, batch.slice(start, end - start)])
                    continue
                step = max(1, pairs_at_once // max(1, len(points)))
                for at in range(start, end if len(points) else start, step):
                    row, point, distance = closest(x[at : min(at + step, end)], points, k)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": batch.column("query_id").take(pa.array(row + at)),
                        "neighbor_id": others.column("neighbor_id").take(pa.array(point)),
                        "neighbor_label": others.column("neighbor_label").take(pa.array(point)),
                        "distance": pa.array(distance),
                    })

    kinds = [T.StructField(c, rows.schema[c].dataType) for c in ("query_id", "neighbor_id", "neighbor_label")]
    schema = T.StructType([*kinds, T.StructField("distance", T.DoubleType())])
    return rows.sortWithinPartitions("_leaf", "_part", "_asks", "neighbor_id").mapInArrow(search, schema)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    k: int = K,
    exact: bool = True,
    sample_rows: int = SAMPLE_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """The ``k`` nearest candidates of every query by unscaled Euclidean
    distance over ``columns``, ties by smaller id.

    ``queries``: ``query_id`` and the columns; ``candidates``:
    ``neighbor_id``, ``neighbor_label`` and the columns.  Rows with a null
    in the columns take no part.  Returns (query_id, rank, neighbor_id,
    distance, neighbor_label).  ``exact=False`` stops after the first
    leaves, and still returns ``k`` whenever there are as many."""
    cols = list(columns)
    spark = queries.sparkSession
    cands = distinct_vectors(candidates.where(~any_null(cols)).select("neighbor_id", "neighbor_label", *cols), cols, k)
    cands = cut_lineage(cands)
    n = cands.count()
    if n == 0:
        schema = "query_id long, rank int, neighbor_id long, distance double, neighbor_label int"
        return spark.createDataFrame([], schema)
    leaves = max(1, n // leaf_rows)
    fraction = min(1.0, max(sample_rows, SAMPLES_PER_LEAF * leaves) / n)
    sample = cands.sample(fraction=fraction, seed=7).select(*cols).toPandas()
    if sample.empty:
        sample = cands.select(*cols).limit(1).toPandas()
    tree = KdTree.build(sample.to_numpy(dtype=np.float64), leaves).arrays()

    cands = cut_lineage(with_leaf(cands, tree, cols))
    qs = cut_lineage(with_leaf(queries.where(~any_null(cols)).select("query_id", *cols), tree, cols))
    # One row per leaf, as many as the tree has.
    sizes = np.zeros(tree["leaf"].max() + 1, dtype=np.int64)
    for leaf, size in cands.groupBy("_leaf").count().collect():
        sizes[leaf] = size
    more = [(leaf, other) for leaf, others in helpers(tree, sizes, k).items() for other in others]
    start = qs
    if more:
        other = spark.createDataFrame(more, "_leaf long, _other long")
        start = qs.unionByName(qs.join(other, "_leaf").drop("_leaf").withColumnRenamed("_other", "_leaf"))
    first = _nearest(nearest_in_leaves(start, cands, cols, k), k)
    if not exact:
        return first.select("query_id", "rank", "neighbor_id", "distance", "neighbor_label")

    bound = first.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.max("distance")).otherwise(F.lit(float("inf"))).alias("_bound")
    )
    bounded = qs.join(bound, "query_id", "left").fillna(float("inf"), subset=["_bound"])
    visited = cut_lineage(visits(bounded, tree, cols).join(qs.drop("_leaf"), "query_id"))
    final = _nearest(nearest_in_leaves(visited, cands, cols, k), k)
    return final.select("query_id", "rank", "neighbor_id", "distance", "neighbor_label")


def vote(neighbours: DataFrame) -> DataFrame:
    """Add ``score`` (share of label 1 among a query's neighbours) and
    ``prediction`` (1 when score >= 0.5)."""
    w = Window.partitionBy("query_id")
    score = F.avg(F.col("neighbor_label").cast("double")).over(w)
    return neighbours.withColumn("score", score).withColumn(
        "prediction", F.when(F.col("score") >= 0.5, F.lit(1)).otherwise(F.lit(0))
    )
