"""Mixing document sources to target weights by repeating documents.

Every source gets a share of all words by its weight, but never more than a
few times its own words; what it cannot take goes to the others.  The target
over the source's words is its repetition rate: each document is taken
floor(rate) times, and once more with a chance equal to the fraction.

The last copies of a source are drawn together: its documents stand in a row
by size, and from a start that a hash gives, every step of one in the
running sum of their chances takes the document there.  Each document has
exactly its chance, and the words taken stay close to the target even where a
few documents hold most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import saved
from riskframe.operators.ranking import running_totals
from riskframe.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in order, over and over
MOST = 3  # times that a source, and so a document, is repeated
SALT = "mixture"  # of the draws for the last copies

SPACES = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; a null text
    has none.  Each word and the space behind it becomes one character."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{SPACES}]++", "")
    return F.length(F.regexp_replace(trimmed, f"[^{SPACES}]++[{SPACES}]*+", "x")).cast("long")


def share_out(sources: DataFrame, size: str = "source_size", weight: str = "weight", most: float = MOST) -> DataFrame:
    """``sources`` with ``target``: all sizes together, shared by weight, with
    no target above ``most`` times its source's size.

    A full source leaves the rest to the others, which may fill more of them.
    In the order in which they fill, the level (target over weight) that is
    left for the others rises as long as sources are full, then falls: its
    maximum is the level of all that are not.  Running totals give it without
    gathering the sources.  Weights are positive; sources are unique.
    """
    room = F.col(size) * float(most)
    ranked = running_totals(
        sources.withColumn("_room", room).withColumn("_ratio", room / F.col(weight)),
        [], ["_ratio", *sources.columns], ["_room", weight, size], position_col="_place", total_suffix="_all",
    )
    left = F.col(f"{size}_all") - (F.col("_room_cum") - F.col("_room"))
    open_weight = F.col(f"{weight}_all") - (F.col(f"{weight}_cum") - F.col(weight))
    level = ranked.agg(F.max(F.try_divide(left, open_weight)).alias("_level"))
    both = sources.join(F.broadcast(level))  # one row
    return both.withColumn("target", F.least(room, F.col(weight) * F.col("_level"))).drop("_level")


def mixed(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    most: float = MOST,
    salt: str = SALT,
) -> DataFrame:
    """(key, source, size, source_size, target, rate, copies) for every row:
    how often the mix takes it.

    Sources in the order of their names, null last, get the ``weights`` in
    turn.  ``size`` counts words; a null text has none.  The draws depend on
    the rows alone, so reruns agree; rows that repeat a key are drawn one by
    one.  An empty table gives an empty result, and sources without words a
    rate of 0.  Other columns are ignored.
    """
    sized = docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"), word_count(F.col(text)).alias("size"))
    sized = saved(sized, "mixture-sizes")
    sources = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    placed = running_totals(sources, [], [F.col("_source").asc_nulls_last()], [], position_col="_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int")
    shared = share_out(saved(placed.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn + 1)), "mixture-sources"), most=most)
    rate = F.least(F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0)), F.lit(float(most)))
    targets = saved(shared.withColumnRenamed("_source", "_of").withColumn("rate", rate).drop("weight"), "mixture-targets")
    rated = sized.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    lined_up = running_totals(rated, ["_place"], [F.desc("size"), "_key"], [], position_col="_number")
    start = F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.col("_source"), F.col("_place")), 11) * 2.0**-53
    chance = F.col("rate") - F.floor("rate")
    steps = lambda number: F.floor(number * chance + start)
    return lined_up.select(
        F.col("_key").alias(key), F.col("_source").alias(source), "size", "source_size", "target", "rate",
        (F.floor("rate") + steps(F.col("_number")) - steps(F.col("_number") - 1)).alias("copies"),
    )


def repeated(docs: DataFrame, copies: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``copies``, a result
    of ``mixed``, says.  Both tables have unique keys."""
    times = copies.where("copies > 0").select(key, F.col("copies").alias("_copies"))
    every = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return docs.join(times, key).withColumn("_copy", every).select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix
    takes from it."""
    mix = mixed(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
