"""Raw score files and positive-id lists, as line tables.

A score file's line 1 is the method name; every other line is an applicant
id and a score separated by spaces or tabs.  A positive-id list holds one id
per line.  Both arrive as rows ``(run_id, [file_name,] line_no, line)`` so
that files of any length are read in parallel; nothing is parsed on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import DECIMAL_PATTERN, trim_blanks

# Runs of spaces and tabs separate the tokens of a score line.
TOKEN_SEPARATOR = "[ \t]+"

# A file's method is joined to its rows in so many parts, so that a file
# holding most rows is spread over many tasks.
FILE_PARTS = 64


def file_methods(score_lines: DataFrame) -> DataFrame:
    """(file_name, method): each file's line 1, trimmed."""
    return score_lines.where(F.col("line_no") == 1).select("file_name", trim_blanks("line").alias("method"))


def scored_rows(score_lines: DataFrame) -> DataFrame:
    """(run_id, file_name, line_no, id, score) for each line after the
    first that has exactly two tokens, the second a decimal.  Other lines
    are skipped; repeated lines count each time."""
    tokens = F.split(trim_blanks("line"), TOKEN_SEPARATOR)
    parsed = score_lines.where(F.col("line_no") > 1).select(
        "run_id", "file_name", "line_no", tokens.alias("_tokens")
    )
    return parsed.where(
        (F.size("_tokens") == 2) & F.try_element_at("_tokens", F.lit(2)).rlike(DECIMAL_PATTERN)
    ).select(
        "run_id",
        "file_name",
        "line_no",
        F.element_at("_tokens", 1).alias("id"),
        F.element_at("_tokens", 2).try_cast("double").alias("score"),
    )


def parse_score_lines(score_lines: DataFrame) -> DataFrame:
    """Scored rows with their file's method attached."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1))).alias("_part")
    methods = file_methods(score_lines).select("*", parts)
    rows = scored_rows(score_lines).withColumn("_part", F.pmod("line_no", F.lit(FILE_PARTS)).cast("int"))
    return rows.join(methods, ["file_name", "_part"], "left").select(
        "run_id", "file_name", "line_no", "method", "id", "score"
    )


def positive_ids(positive_lines: DataFrame) -> DataFrame:
    """(run_id, id, occurrences) for each distinct trimmed non-empty line."""
    trimmed = positive_lines.select("run_id", trim_blanks("line").alias("id")).where(F.col("id") != "")
    return trimmed.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("occurrences"))


def mark_positives(scored: DataFrame, positives: DataFrame) -> DataFrame:
    """Add ``label``: 1 when the row's id is in its run's positive list."""
    marks = positives.select("run_id", "id", F.lit(1).alias("_hit"))
    return scored.join(marks, ["run_id", "id"], "left").withColumn(
        "label", F.coalesce(F.col("_hit"), F.lit(0))
    ).drop("_hit")


def labelled_scores(score_lines: DataFrame, positive_lines: DataFrame) -> DataFrame:
    """Scored rows of every file with their 0/1 label."""
    return mark_positives(scored_rows(score_lines), positive_ids(positive_lines))
