"""Jobs over raw score files and positive-id lists.

A run holds a few score files (one per method) and one positive-id list.
Files can be very long, so every per-file computation is either an
aggregate (partial on each task) or goes through ``running_totals``;
no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics as M
from riskframe.plans.sqlparts import trimmed
from riskframe.functions import DECIMAL_PATTERN
from riskframe.runtime import output_dir
from riskframe.sources import score_files as SF
from riskframe.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "score_lines"), read_table(spark, data_dir, "positive_lines")


def _files(score_lines: DataFrame) -> DataFrame:
    return score_lines.select("run_id", "file_name").distinct()


def parse_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method, applicant id and score of every readable score line."""
    score_lines, _ = _lines(spark, data_dir)
    return SF.parse_score_lines(score_lines)


_PATTERN = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")

SCORED_SQL = f"""
tok AS (
  SELECT run_id, file_name, line_no, string_split_regex({trimmed('line')}, '[ \\t]+') AS t
  FROM score_lines WHERE line_no > 1
), scored AS (
  SELECT run_id, file_name, line_no, t[1] AS id, CAST(t[2] AS DOUBLE) AS score
  FROM tok WHERE len(t) = 2 AND regexp_full_match(t[2], '{_PATTERN}')
), pos AS (
  SELECT DISTINCT run_id, {trimmed('line')} AS id FROM positive_lines WHERE {trimmed('line')} <> ''
), labelled AS (
  SELECT s.*, CASE WHEN p.id IS NULL THEN 0 ELSE 1 END AS label
  FROM scored s LEFT JOIN pos p ON s.run_id = p.run_id AND s.id = p.id
), files AS (
  SELECT DISTINCT run_id, file_name FROM score_lines
), totals AS (
  SELECT f.file_name, COALESCE(SUM(label), 0) AS P, COALESCE(SUM(1 - label), 0) AS N
  FROM files f LEFT JOIN labelled l ON f.file_name = l.file_name GROUP BY f.file_name
)"""

PARSE_SCORE_FILES_SQL = f"""
WITH {SCORED_SQL}, methods AS (
  SELECT file_name, {trimmed('line')} AS method FROM score_lines WHERE line_no = 1
)
SELECT s.run_id, s.file_name, s.line_no, m.method, s.id, s.score
FROM scored s LEFT JOIN methods m ON s.file_name = m.file_name
"""


def parse_positive_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed ids of each run's positive list and how many lines
    gave each."""
    _, positive_lines = _lines(spark, data_dir)
    return SF.positive_ids(positive_lines)


PARSE_POSITIVE_IDS_SQL = f"""
SELECT run_id, {trimmed('line')} AS id, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM positive_lines WHERE {trimmed('line')} <> '' GROUP BY run_id, {trimmed('line')}
"""


def mark_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored row labelled 1 when its id is in the run's positive list."""
    score_lines, positive_lines = _lines(spark, data_dir)
    return SF.labelled_scores(score_lines, positive_lines).select("file_name", "line_no", "id", "score", "label")


MARK_POSITIVES_SQL = f"""
WITH {SCORED_SQL}
SELECT file_name, line_no, id, score, label FROM labelled
"""


def _area_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    score_lines, positive_lines = _lines(spark, data_dir)
    return SF.labelled_scores(score_lines, positive_lines), _files(score_lines)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each score file, ties grouped."""
    labelled, files = _area_frame(spark, data_dir)
    areas = M.curve_areas(labelled, ["file_name"], "score", "label")
    return files.select("file_name").join(areas, "file_name", "left").select("file_name", "area_under_roc")


_CURVE_SQL = f"""
WITH {SCORED_SQL}, dist AS (
  SELECT file_name, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM labelled GROUP BY file_name, score
), run AS (
  SELECT file_name, score, pos, neg,
         SUM(pos) OVER (PARTITION BY file_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         SUM(neg) OVER (PARTITION BY file_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp
  FROM dist
), parts AS (
  SELECT r.file_name, t.P, t.N,
         neg * (2.0 * tp - pos) AS roc_part,
         pos * (tp / (tp + fp) + CASE WHEN tp - pos + fp - neg = 0 THEN tp / (tp + fp)
                                      ELSE (tp - pos) / (tp - pos + fp - neg) END) AS pr_part
  FROM run r JOIN totals t ON r.file_name = t.file_name
), areas AS (
  SELECT file_name,
         CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM(roc_part) / (2.0 * MAX(P) * MAX(N)) END AS area_under_roc,
         CASE WHEN MAX(P) > 0 THEN SUM(pr_part) / (2.0 * MAX(P)) END AS area_under_pr
  FROM parts GROUP BY file_name
)"""

AREA_UNDER_ROC_SQL = _CURVE_SQL + """
SELECT f.file_name, a.area_under_roc FROM files f LEFT JOIN areas a ON f.file_name = a.file_name
"""


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall area of each score file, ties grouped."""
    labelled, files = _area_frame(spark, data_dir)
    areas = M.curve_areas(labelled, ["file_name"], "score", "label")
    return files.select("file_name").join(areas, "file_name", "left").select("file_name", "area_under_pr")


AREA_UNDER_PR_SQL = _CURVE_SQL + """
SELECT f.file_name, a.area_under_pr FROM files f LEFT JOIN areas a ON f.file_name = a.file_name
"""


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each score file from quantile sketches, for score sets
    too large to sort; within 0.002 of the exact value."""
    labelled, files = _area_frame(spark, data_dir)
    areas = M.approx_area_under_roc(labelled, ["file_name"], "score", "label")
    return files.select("file_name").join(areas, "file_name", "left").select("file_name", "area_under_roc")


def _ascending_points(labelled: DataFrame) -> DataFrame:
    return M.ranked_curve(labelled, ["file_name"], [F.col("score").asc(), F.col("line_no").asc()], "label")


def _class_totals(points: DataFrame) -> DataFrame:
    """(file_name, P, N) of each file with scored rows."""
    return points.where(F.col("point") == 1).select("file_name", "P", "N")


def _with_origin(points: DataFrame, files: DataFrame) -> DataFrame:
    origin = files.select("file_name").join(_class_totals(points), "file_name", "left").select(
        "file_name",
        F.lit(0).cast("long").alias("point"),
        F.when(F.coalesce(F.col("N"), F.lit(0)) > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.coalesce(F.col("P"), F.lit(0)) > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points.select("file_name", "point", "fpr", "tpr"))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score file, the ROC points of its rows ranked by score ascending
    then line number, from point 0 at (0, 0)."""
    labelled, files = _area_frame(spark, data_dir)
    return _with_origin(_ascending_points(labelled), files)


ROC_CURVE_POINTS_SQL = f"""
WITH {SCORED_SQL}, r AS (
  SELECT file_name,
         ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY score, line_no) AS point,
         SUM(label) OVER (PARTITION BY file_name ORDER BY score, line_no ROWS UNBOUNDED PRECEDING) AS tp,
         SUM(1 - label) OVER (PARTITION BY file_name ORDER BY score, line_no ROWS UNBOUNDED PRECEDING) AS fp
  FROM labelled
)
SELECT r.file_name, CAST(point AS BIGINT) AS point, fp / NULLIF(CAST(t.N AS DOUBLE), 0) AS fpr,
       tp / NULLIF(CAST(t.P AS DOUBLE), 0) AS tpr
FROM r JOIN totals t ON r.file_name = t.file_name
UNION ALL
SELECT file_name, CAST(0 AS BIGINT), CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM totals
"""


def evaluate_score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score file: method, scored rows, positives and the ROC area of
    the curve ranked by score ascending; each file's points are written."""
    score_lines, positive_lines = _lines(spark, data_dir)
    labelled = SF.labelled_scores(score_lines, positive_lines)
    files = _files(score_lines)
    points = _ascending_points(labelled)
    out = output_dir(spark, "evaluate_score_runs")
    points.write.mode("overwrite").parquet(f"{out}/steps")
    steps = spark.read.parquet(f"{out}/steps")
    _with_origin(steps, files).write.mode("overwrite").partitionBy("file_name").parquet(f"{out}/curve_points")
    area = steps.groupBy("file_name").agg(F.sum("_area_part").alias("_a"))
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    return (
        files.join(SF.file_methods(score_lines), "file_name", "left")
        .join(_class_totals(steps), "file_name", "left")
        .join(area, "file_name", "left")
        .select(
            "run_id",
            "file_name",
            "method",
            (F.coalesce(F.col("P"), F.lit(0)) + F.coalesce(F.col("N"), F.lit(0))).cast("long").alias("scored_rows"),
            F.coalesce(F.col("P"), F.lit(0)).cast("long").alias("positives"),
            F.when((P > 0) & (N > 0), F.col("_a") / (P * N)).alias("roc_area"),
        )
    )


EVALUATE_SCORE_RUNS_SQL = f"""
WITH {SCORED_SQL}, methods AS (
  SELECT file_name, {trimmed('line')} AS method FROM score_lines WHERE line_no = 1
), r AS (
  SELECT file_name, label,
         SUM(label) OVER (PARTITION BY file_name ORDER BY score, line_no ROWS UNBOUNDED PRECEDING) AS tp
  FROM labelled
), a AS (
  SELECT file_name, SUM(CASE WHEN label = 0 THEN tp ELSE 0 END) AS s FROM r GROUP BY file_name
)
SELECT f.run_id, f.file_name, m.method, CAST(t.P + t.N AS BIGINT) AS scored_rows, CAST(t.P AS BIGINT) AS positives,
       CASE WHEN t.P > 0 AND t.N > 0 THEN a.s / (CAST(t.P AS DOUBLE) * t.N) END AS roc_area
FROM files f LEFT JOIN methods m ON f.file_name = m.file_name
LEFT JOIN totals t ON f.file_name = t.file_name LEFT JOIN a ON f.file_name = a.file_name
"""


def choose_score_cutoffs(spark: SparkSession, data_dir: str, percent: int = 90) -> DataFrame:
    """Per score file the highest cut-off that catches ``percent`` of the
    positives, and what it costs; null where a file has none."""
    score_lines, positive_lines = _lines(spark, data_dir)
    cutoffs = M.recall_cutoffs(SF.labelled_scores(score_lines, positive_lines), ["file_name"], percent)
    files = _files(score_lines).join(SF.file_methods(score_lines), "file_name", "left").join(cutoffs, "file_name", "left")
    flagged = F.try_divide((F.col("tp") + F.col("fp")).cast("double"), F.expr("tp + fp + fn + tn"))
    return files.select(
        "run_id", "file_name", "method", "cutoff", "tp", "fp", "fn", "tn", *M.threshold_columns(), flagged.alias("flagged_share")
    )


CHOOSE_SCORE_CUTOFFS_SQL = f"""
WITH {SCORED_SQL}, methods AS (
  SELECT file_name, {trimmed('line')} AS method FROM score_lines WHERE line_no = 1
), enough AS (
  SELECT file_name, MAX(score) AS cutoff FROM (
    SELECT file_name, score, SUM(label) OVER (PARTITION BY file_name ORDER BY score DESC) AS tp FROM labelled
  ) JOIN totals USING (file_name) WHERE P > 0 AND 10 * tp >= 9 * P GROUP BY file_name
), counts AS (
  SELECT file_name, cutoff, COUNT(*) FILTER (WHERE score >= cutoff AND label = 1) AS tp, COUNT(*) FILTER (WHERE score >= cutoff AND label = 0) AS fp,
         COUNT(*) FILTER (WHERE score < cutoff AND label = 1) AS fn, COUNT(*) FILTER (WHERE score < cutoff AND label = 0) AS tn
  FROM labelled JOIN enough USING (file_name) GROUP BY ALL
)
SELECT run_id, f.file_name, method, cutoff, tp, fp, fn, tn, tp / (tp + fp) AS precision, tp / (tp + fn) AS recall,
       2.0 * tp / (2 * tp + fp + fn) AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy, (tp + fp) / (tp + fp + fn + tn) AS flagged_share
FROM files f LEFT JOIN methods m ON f.file_name = m.file_name LEFT JOIN counts c ON f.file_name = c.file_name
"""
