"""Oversampling: new minority rows between existing ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import keyed_uniform
from riskframe.operators.features import COMPACT_FEATURES, LABEL
from riskframe.operators.history import KEY
from riskframe.operators.neighbours import nearest_neighbours
from riskframe.operators.ranking import running_totals
from riskframe.operators.sampling import class_counts

NEIGHBOURS = 5


def nearest_others(rows: DataFrame, columns: Sequence[str], k: int = NEIGHBOURS, key: str = KEY) -> DataFrame:
    """(base_id, others): each row's ``k`` nearest other rows, closest first,
    with their id and columns.  Ties go to smaller ids."""
    queries = rows.select(F.col(key).alias("query_id"), *columns)
    candidates = rows.select(F.col(key).alias("neighbor_id"), F.lit(1).alias("neighbor_label"), *columns)
    # One more than needed, as a row can be its own nearest neighbour.
    found = nearest_neighbours(queries, candidates, columns, k + 1).where("query_id != neighbor_id")
    closest = Window.partitionBy("query_id").orderBy("rank")
    found = found.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k)
    other = F.struct("place", "neighbor_id", *columns)
    return found.join(candidates, "neighbor_id").groupBy(F.col("query_id").alias("base_id")).agg(F.sort_array(F.collect_list(other)).alias("others"))


def oversample(
    rows: DataFrame, columns: Sequence[str] = COMPACT_FEATURES, key: str = KEY, label: str = LABEL, salt: str = "oversample"
) -> DataFrame:
    """New rows (base_id, copy, neighbor_id, weight, columns...) of label 1, as
    many as make both classes equal.

    Each lies between a label-1 row and one of its nearest others, at a weight
    from 0 to 1.  Every base gets as many new rows as any other, or one more.
    All draws depend on ids alone, so reruns agree.  With fewer than two
    label-1 rows, or no fewer than label-0 rows, there are none.  Ids are
    unique and ``columns`` hold no null."""
    minority = rows.where(F.col(label) == 1)
    n0, n1 = class_counts(rows, label).head()
    each, more = divmod(max(n0 - n1, 0), max(n1, 1))
    bases = minority.select(F.col(key).alias("base_id"), *columns, keyed_uniform(salt, key).alias("draw"))
    placed = running_totals(bases, [], ["draw", "base_id"], [], position_col="at")
    number = F.lit(each) + F.when(F.col("at") <= more, 1).otherwise(0)
    copies = placed.where(number > 0).select("base_id", *columns, F.explode(F.sequence(F.lit(1), number.cast("int"))).alias("copy"))
    drawn = lambda what: keyed_uniform(f"{salt}-{what}", F.concat_ws(":", "base_id", "copy"))
    chosen = F.get("others", F.floor(drawn("neighbour") * F.size("others")).cast("int"))
    made = copies.join(nearest_others(minority, columns, key=key), "base_id").select("*", chosen.alias("other"), drawn("weight").alias("weight"))
    between = [(F.col(c) + F.col("weight") * (F.col(f"other.{c}") - F.col(c))).alias(c) for c in columns]
    return made.select("base_id", "copy", F.col("other.neighbor_id").alias("neighbor_id"), "weight", *between)
