"""How well the keys of related tables fit together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Link:
    """Rows of ``child`` name a row of ``parent`` by ``key``."""

    child: str
    parent: str
    key: str
    parent_tables: tuple[str, ...] = ()  # that make up the parent, if not one table

    @property
    def parents(self) -> tuple[str, ...]:
        return self.parent_tables or (self.parent,)


def key_counts(tables: Mapping[str, DataFrame], links: Sequence[Link]) -> DataFrame:
    """(key_column, key, <table>...): how many rows of each table have a key.

    Every table is read once, whatever the number of its links, and every key
    is counted on each task before it moves, so a key that holds most rows
    costs no more than others.  A table without the column has 0 rows there."""
    used = {(t, x.key) for x in links for t in (x.child, *x.parents)}
    cells = None
    for name, df in tables.items():
        keys = [k for t, k in sorted(used) if t == name]
        if not keys:
            continue
        both = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("long").alias("key")) for k in keys])
        part = df.select(F.lit(name).alias("table"), F.inline(both))
        cells = part if cells is None else cells.unionByName(part)
    return cells.groupBy("key_column", "key").agg(*[F.count_if(F.col("table") == t).alias(t) for t in tables])


def link_keys(counts: DataFrame, links: Sequence[Link]) -> DataFrame:
    """(child_table, parent_table, key_column, key, child_rows, in_parent) for
    each key that a link's child or parent has, from ``key_counts``.  No parent
    has the null key."""
    found = [
        F.when(F.col("key_column") == x.key, F.struct(
            F.lit(x.child).alias("child_table"), F.lit(x.parent).alias("parent_table"), F.col(x.child).alias("child_rows"),
            (F.col("key").isNotNull() & (sum(F.col(t) for t in x.parents) > 0)).alias("in_parent"),
        ))
        for x in links
    ]
    every = counts.select("key_column", "key", F.inline(F.array_compact(F.array(*found))))
    return every.where("child_rows > 0 or in_parent").select("child_table", "parent_table", "key_column", "key", "child_rows", "in_parent")


def link_report(keys: DataFrame, links: Sequence[Link]) -> DataFrame:
    """One row per link, from ``link_keys``: rows and distinct keys of the
    child, those whose key the parent lacks, parents without a child, and the
    most rows of one key.  Rows with a null key count as rows only."""
    real, orphan = F.col("key").isNotNull() & (F.col("child_rows") > 0), ~F.col("in_parent")
    report = keys.groupBy("child_table", "parent_table").agg(
        F.sum("child_rows").alias("child_rows"),
        F.count_if(real).alias("child_keys"),
        F.sum(F.when(orphan, F.col("child_rows"))).alias("orphan_rows"),
        F.count_if(real & orphan).alias("orphan_keys"),
        F.count_if(F.col("child_rows") == 0).alias("childless_parents"),
        F.max(F.when(real, F.col("child_rows"))).alias("max_rows_per_key"),
    )
    rows = [(x.child, x.parent, x.key) for x in links]
    every = keys.sparkSession.createDataFrame(rows, "child_table string, parent_table string, key_column string")
    return every.join(report, ["child_table", "parent_table"], "left").fillna(0)
