"""The 22-feature wide table, its category numbering, and naive Bayes on
the occupation one-hot vector.

Categories are numbered by MLlib's ``StringIndexer`` in frequency order
(most frequent first, ties by text) - the numbering any downstream MLlib
encoder would use.  Fitting the indexer is one distributed count per
column; the fitted label lists are as long as the number of categories and
travel with the model, so applying it is a per-row lookup with no join and
no shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions import any_null, parse_decimal, ratio
from riskframe.operators import models as ML
from riskframe.operators import sampling as S
from riskframe.operators.features import LABEL, history_summary
from riskframe.operators.history import KEY
from riskframe.plans.feature_tables import _bureau
from riskframe.runtime import output_dir
from riskframe.sources.tables import read_table

# Columns numbered by frequency and kept as a single index.
INDEXED_COLUMNS = (
    "FLAG_OWN_CAR", "CODE_GENDER", "FLAG_OWN_REALTY", "FLAG_MOBIL",
    "NAME_CONTRACT_TYPE", "FLAG_DOCUMENT_2", "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_4",
)
# Columns numbered by frequency and expanded to one-hot vectors.
ONE_HOT_COLUMNS = (
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "OCCUPATION_TYPE",
)
CATEGORY_COLUMNS = INDEXED_COLUMNS + ONE_HOT_COLUMNS
CAST_COLUMNS = ("AMT_CREDIT", "AMT_GOODS_PRICE", "DAYS_EMPLOYED", "DAYS_BIRTH")
HISTORY_COLUMNS = ("avg_CREDIT_DAY_OVERDUE", "min_DAYS_CREDIT", "max_DAYS_CREDIT", "avg_DAYS_CREDIT", "late_loan_ratio")
NB_SHARE = 0.6


def category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants with outside credit and no missing category:
    categories as text, the four cast measures and the history statistics."""
    apps = read_table(spark, data_dir, "application_train").select(
        KEY, LABEL, *CAST_COLUMNS, *[F.col(c).cast("string").alias(c) for c in CATEGORY_COLUMNS]
    )
    summary = history_summary(_bureau(spark, data_dir)).select(
        KEY, *HISTORY_COLUMNS[:-1], ratio("late_loans", "previous_loans_count").alias("late_loan_ratio")
    )
    joined = apps.where(~any_null(CATEGORY_COLUMNS)).join(summary, KEY)
    return joined.select(
        KEY, LABEL, *[parse_decimal(c).alias(c) for c in CAST_COLUMNS], *HISTORY_COLUMNS, *CATEGORY_COLUMNS
    )


def fit_indexers(rows: DataFrame, columns=CATEGORY_COLUMNS):
    """One frequency-ordered ``StringIndexerModel`` for all columns."""
    return StringIndexer(
        inputCols=list(columns), outputCols=[f"{c}_index" for c in columns],
        stringOrderType="frequencyDesc", handleInvalid="keep",
    ).fit(rows)


def one_hot(index: Column, width: int) -> Column:
    """0/1 array of length ``width`` with a 1 at ``index``; an index at or
    beyond ``width`` (the dropped last category, or an unseen value) gives
    all zeros."""
    if width <= 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i == index.cast("int"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def widths(indexer) -> dict[str, int]:
    """Categories minus one per column of a fitted indexer."""
    return {c: len(labels) - 1 for c, labels in zip(indexer.getInputCols(), indexer.labelsArray)}


def encode(rows: DataFrame, indexer) -> DataFrame:
    """Apply the fitted numbering: ``<c>_index`` for indexed columns and
    ``<c>_vec`` for one-hot columns."""
    w = widths(indexer)
    indexed = indexer.transform(rows)
    return indexed.select(
        KEY, LABEL, *CAST_COLUMNS, *HISTORY_COLUMNS,
        *[F.col(f"{c}_index").cast("double").alias(f"{c}_index") for c in INDEXED_COLUMNS],
        *[one_hot(F.col(f"{c}_index"), w[c]).alias(f"{c}_vec") for c in ONE_HOT_COLUMNS],
    )


def wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = category_rows(spark, data_dir)
    return encode(rows, fit_indexers(rows))


def build_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-feature table per labelled applicant, written as Parquet."""
    path = output_dir(spark, "build_wide_features")
    wide_features(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category value of the wide-feature columns with its frequency,
    its index (0 = most frequent, ties by text) and, for one-hot columns,
    the vector width.  One distributed count over (column, value)."""
    rows = category_rows(spark, data_dir)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
    counts = rows.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    per_column = Window.partitionBy("column_name")
    ranked = counts.withColumn(
        "category_index",
        (F.row_number().over(per_column.orderBy(F.col("frequency").desc(), F.col("value").asc())) - 1).cast("int"),
    ).withColumn("_n", F.count(F.lit(1)).over(per_column))
    return ranked.select(
        "column_name", "value", "category_index", "frequency",
        F.when(F.col("column_name").isin(*ONE_HOT_COLUMNS), (F.col("_n") - 1).cast("int")).alias("width"),
    )


def _category_indexes_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in CATEGORY_COLUMNS)
    cells = "\n  UNION ALL\n  ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM r" for c in CATEGORY_COLUMNS
    )
    one_hot = ", ".join(f"'{c}'" for c in ONE_HOT_COLUMNS)
    return f"""
WITH r AS (
  SELECT * FROM application_train
  WHERE {complete} AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM bureau)
),
cells AS (
  {cells}
),
counts AS (SELECT column_name, value, CAST(COUNT(*) AS BIGINT) AS frequency FROM cells GROUP BY column_name, value)
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS INTEGER)
         AS category_index,
       frequency,
       CASE WHEN column_name IN ({one_hot})
            THEN CAST(COUNT(*) OVER (PARTITION BY column_name) - 1 AS INTEGER) END AS width
FROM counts
"""


CATEGORY_INDEXES_SQL = _category_indexes_sql()


def _wide_features_sql() -> str:
    from riskframe.plans.sqlparts import num

    complete = " AND ".join(f"a.{c} IS NOT NULL" for c in CATEGORY_COLUMNS)
    joins = "\n".join(
        f"JOIN idx i{n} ON i{n}.column_name = '{c}' AND i{n}.value = CAST(a.{c} AS VARCHAR)"
        for n, c in enumerate(CATEGORY_COLUMNS)
    )
    indexed = ", ".join(
        f"CAST(i{n}.category_index AS DOUBLE) AS {c}_index"
        for n, c in enumerate(CATEGORY_COLUMNS) if c in INDEXED_COLUMNS
    )
    vectors = ", ".join(
        f"list_transform(range(w{n}.width), lambda x: CASE WHEN x = i{n}.category_index THEN 1.0 ELSE 0.0 END) AS {c}_vec"
        for n, c in enumerate(CATEGORY_COLUMNS) if c in ONE_HOT_COLUMNS
    )
    width_joins = "\n".join(
        f"JOIN (SELECT DISTINCT width FROM idx WHERE column_name = '{c}') w{n} ON TRUE"
        for n, c in enumerate(CATEGORY_COLUMNS) if c in ONE_HOT_COLUMNS
    )
    casts = ", ".join(f"{num('a.' + c)} AS {c}" for c in CAST_COLUMNS)
    return f"""
WITH idx AS ({CATEGORY_INDEXES_SQL}),
h AS (
  SELECT SK_ID_CURR,
         AVG(CAST(CREDIT_DAY_OVERDUE AS DOUBLE)) AS avg_CREDIT_DAY_OVERDUE,
         CAST(MIN(DAYS_CREDIT) AS DOUBLE) AS min_DAYS_CREDIT,
         CAST(MAX(DAYS_CREDIT) AS DOUBLE) AS max_DAYS_CREDIT,
         AVG(CAST(DAYS_CREDIT AS DOUBLE)) AS avg_DAYS_CREDIT,
         CAST(COUNT(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS DOUBLE) / COUNT(*) AS late_loan_ratio
  FROM bureau GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR, a.TARGET, {casts},
       h.avg_CREDIT_DAY_OVERDUE, h.min_DAYS_CREDIT, h.max_DAYS_CREDIT, h.avg_DAYS_CREDIT, h.late_loan_ratio,
       {indexed},
       {vectors}
FROM application_train a
JOIN h ON h.SK_ID_CURR = a.SK_ID_CURR
{joins}
{width_joins}
WHERE {complete}
"""


BUILD_WIDE_FEATURES_SQL = _wide_features_sql()


def _fit_naive_bayes(train: DataFrame, vector: str):
    return ML.fit(ML.naive_bayes(), ML.array_features(train, vector))


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on the occupation one-hot
    vector: 70/30 split, training side undersampled to 0.6; the score is the
    posterior probability of class 1."""
    wide = build_wide_features(spark, data_dir).select(KEY, LABEL, "OCCUPATION_TYPE_vec")
    flagged = S.rebalance(wide, KEY, NB_SHARE, weights=(0.7, 0.3))
    train = flagged.where((F.col("side") == "train") & F.col("kept"))
    test = flagged.where(F.col("side") == "test")
    model = _fit_naive_bayes(train, "OCCUPATION_TYPE_vec")
    return ML.score(model, ML.array_features(test, "OCCUPATION_TYPE_vec"), (KEY, LABEL))


def naive_bayes_on_rows(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """Naive Bayes on the occupation vector for given feature rows (80/20
    split, training side undersampled to 0.6).  The occupation numbering
    comes from the full wide table; rows without an occupation, or with one
    outside it, get the all-zero vector and are scored by the prior."""
    rows = category_rows(spark, data_dir)
    indexer = fit_indexers(rows, ("OCCUPATION_TYPE",))
    width = widths(indexer)["OCCUPATION_TYPE"]
    occupation = read_table(spark, data_dir, "application_train").select(KEY, "OCCUPATION_TYPE")
    with_occ = features.select(KEY, LABEL).join(occupation, KEY, "left")
    vec = one_hot(F.col("OCCUPATION_TYPE_index"), width).alias("OCCUPATION_TYPE_vec")
    encoded = indexer.transform(with_occ).select(KEY, LABEL, vec)
    flagged = S.rebalance(encoded, KEY, NB_SHARE)
    train = flagged.where((F.col("side") == "train") & F.col("kept"))
    test = flagged.where(F.col("side") == "test")
    model = _fit_naive_bayes(train, "OCCUPATION_TYPE_vec")
    return ML.score(model, ML.array_features(test, "OCCUPATION_TYPE_vec"), (KEY, LABEL))
