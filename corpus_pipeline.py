"""A training corpus from raw documents, in five stages.

Every stage takes the documents that the one before kept and returns those it
keeps, with all their columns; the last returns token ids and decoded text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import encode, load_tokenizer
from riskframe.llm.common import saved
from riskframe.llm.decontaminate import contaminated, find_benchmark_words
from riskframe.llm.exact_dedup import exact_duplicates, text_digest
from riskframe.llm.language_id import UNKNOWN, identify_languages, train
from riskframe.llm.near_dedup import near_duplicates
from riskframe.sources.tables import read_table

UNIFORM_BITS = 8  # a byte costs this much when nothing is known about a text


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that no learned language explains
    better than random bytes."""
    found = identify_languages(docs, train(docs), into="_language")
    kept = (F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.bits_per_byte") < UNIFORM_BITS)
    return found.where(kept).drop("_language")


def without_rows(docs: DataFrame, dropped: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The documents whose keys are not in ``dropped``, a stored table."""
    return docs.join(dropped.select(*keys), list(keys), "left_anti").select(*docs.columns)


def one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest id, once if that row is
    repeated.  Different texts that share an id are judged apart."""
    row = ["doc_id", "_digest"]
    found = exact_duplicates(docs).where("group_size > 1").groupBy("doc_id", F.col("text_sha256").alias("_digest"))
    found = found.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    found = saved(found.where("not kept or n > 1"), "exact-copies")
    keyed = docs.withColumn("_digest", text_digest(F.col("text")))
    once = without_rows(keyed, found, row)
    repeated = found.where("kept")
    if not repeated.isEmpty():
        once = once.unionByName(keyed.join(repeated.select(*row), row, "left_semi").dropDuplicates(row))
    return once.select(*docs.columns)


def one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, keep the one with the smallest id."""
    return without_rows(docs, saved(near_duplicates(docs).where("in_class").select("doc_id"), "near-copies"))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages to a notable share."""
    found = find_benchmark_words(docs, read_table(spark, sf_dir, "benchmark"), into="_overlap")
    return found.where(~contaminated("_overlap")).drop("_overlap")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document."""
    return encode(docs, load_tokenizer(), decoded=True)


STAGES = [
    ("language", known_language),
    ("exact copies", one_exact_copy),
    ("near copies", one_near_copy),
    ("benchmark", no_benchmark_text),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is a table that the
    next stage reads.  Documents without words, null texts too, go in the first
    stage; of a repeated row one stays; an empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
