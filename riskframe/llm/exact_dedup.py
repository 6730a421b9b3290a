"""Exact duplicates: equal texts, ignoring the case of A-Z.

Rows are grouped by a 128-bit content hash together with the text itself, so
Spark compares the bytes inside each hash group and two texts that merely
share a hash stay apart.  Copies are counted on each task before the shuffle;
a distinct text crosses the network once per task, however many copies it
has.  The groups are then joined back to the rows through digests only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import lower_ascii, saved
from riskframe.sources.tables import read_table

# The same result as one DuckDB statement.
EXACT_DUPLICATES_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body)
"""


def content_hash(text: Column) -> Column:
    """128 bits of the text."""
    return F.unhex(F.md5(text))


def text_digest(text: Column) -> Column:
    """``text_sha256`` of a text, the same for all that count as equal."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: str = "smallest",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row.

    ``keep`` chooses the row that stays: that with the ``smallest`` or the
    ``largest`` key.  A null text counts as empty, so empty and null texts
    form one group.  Rows that repeat a key all count in ``group_size`` and
    share its decision.  An empty table gives an empty result; other columns
    are ignored.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    body = lower_ascii(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(key).alias("_key"), body.alias("_body"))
    hashes = [hashed(F.col("_body")).alias("_hash"), F.unhex(F.sha2("_body", 256)).alias("_sha")]
    groups = (
        rows.select("_key", hashes[0], "_body")
        .groupBy("_hash", "_body")
        .agg(F.count(F.lit(1)).alias("group_size"), chosen("_key").alias("keep_id"))
        .select("_hash", hashes[1], "group_size", "keep_id")
    )
    joined = rows.select("_key", *hashes).join(saved(groups, "content-groups"), ["_hash", "_sha"])
    return joined.select(
        F.col("_key").alias(key),
        "keep_id",
        "group_size",
        (F.col("_key") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays: the one with the largest id."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
