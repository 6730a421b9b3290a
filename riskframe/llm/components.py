"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, class) for every end of a link (a, b): the smallest id that it is
    connected with.

    Each round turns links towards the smallest neighbour: first those to
    larger neighbours, then those to smaller ones, until every node has one
    link and that ends in the smallest id of its component.  A node with very
    many neighbours is never gathered: its smallest neighbour is found by a
    partial aggregation and joined back to the links.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not finished(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = saved(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links-large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.greatest("v", "m").alias("v"), F.col("m"), "u")
        turned = F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))
        edges = saved(small.select(F.inline(turned)).where("u != v").distinct(), "links")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("class")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("class")).distinct()
    )


def finished(edges: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or only links
    from larger ones."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or up > 0 and least = 0").isEmpty()
