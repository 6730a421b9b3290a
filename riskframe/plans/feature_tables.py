"""Jobs that build, type, assemble and summarise applicant feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features as FT
from riskframe.operators.history import KEY, OVERDUE
from riskframe.plans.sqlparts import compact_features_sql, num
from riskframe.runtime import output_dir
from riskframe.sources.tables import read_table

_APP_COLUMNS = (KEY, "TARGET", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_CREDIT", "AMT_INCOME_TOTAL")


def _applications(spark: SparkSession, data_dir: str, table: str = "application_train") -> DataFrame:
    df = read_table(spark, data_dir, table)
    return df.select(*[c for c in _APP_COLUMNS if c in df.columns])


def _bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau").select(KEY, "DAYS_CREDIT", OVERDUE)


def training_features(spark: SparkSession, data_dir: str, *, with_count: bool = False) -> DataFrame:
    """The labelled compact features (lazy; nothing is written)."""
    return FT.compact_features(_applications(spark, data_dir), _bureau(spark, data_dir), with_count=with_count)


def scoring_features(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """The unlabelled compact features of ``application_test`` (lazy)."""
    return FT.compact_features(
        _applications(spark, data_dir, "application_test"), _bureau(spark, data_dir), labelled=False, **kwargs
    )


def _write_and_reload(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = output_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six features, TARGET and SK_ID_CURR per labelled applicant with
    outside-credit history, written as a Parquet feature table."""
    return _write_and_reload(spark, training_features(spark, data_dir), "build_training_features")


BUILD_TRAINING_FEATURES_SQL = (
    "SELECT EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, late_loan_ratio, avg_DAYS_CREDIT, "
    "credit_over_income, TARGET, SK_ID_CURR FROM (" + compact_features_sql() + ")"
)


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same six features for unlabelled applicants with history,
    written as a Parquet feature table."""
    return _write_and_reload(spark, scoring_features(spark, data_dir), "build_scoring_features")


BUILD_SCORING_FEATURES_SQL = (
    "SELECT EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, late_loan_ratio, avg_DAYS_CREDIT, "
    "credit_over_income, SK_ID_CURR FROM (" + compact_features_sql("application_test", labelled=False) + ")"
)


def compact_features_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled compact features plus the credit count as a seventh."""
    return training_features(spark, data_dir, with_count=True)


COMPACT_FEATURES_WITH_COUNT_SQL = (
    "SELECT EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, late_loan_ratio, avg_DAYS_CREDIT, "
    "credit_over_income, previous_loans_count, TARGET, SK_ID_CURR FROM (" + compact_features_sql() + ")"
)


def type_application_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the nine raw measures of both application tables; rows with
    present but unreadable text go, raw text kept, to a quarantine table."""
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    both = train.select(KEY, F.lit(True).alias("labelled"), F.col("TARGET"), *FT.MEASURE_COLUMNS).unionByName(
        test.select(KEY, F.lit(False).alias("labelled"), F.lit(None).cast("int").alias("TARGET"), *FT.MEASURE_COLUMNS)
    )
    raw = [f"raw_{c}" for c in FT.MEASURE_COLUMNS]
    staged = FT.typed_measures(
        both.select(KEY, "labelled", "TARGET", *FT.MEASURE_COLUMNS, *[F.col(c).alias(f"raw_{c}") for c in FT.MEASURE_COLUMNS]),
        extra=["labelled", "TARGET", *raw],
    )
    out = output_dir(spark, "type_application_measures")
    staged.write.mode("overwrite").parquet(f"{out}/staged")
    stored = spark.read.parquet(f"{out}/staged")
    columns = [KEY, "labelled", "TARGET", *FT.MEASURE_COLUMNS, "invalid_columns"]
    stored.select(*columns).write.mode("overwrite").parquet(f"{out}/typed")
    stored.where(F.size("invalid_columns") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed")


def _type_measures_sql() -> str:
    parsed = ", ".join(f"{num(c)} AS {c}" for c in FT.MEASURE_COLUMNS)
    invalid = ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND {num(c)} IS NULL THEN '{c}' END" for c in sorted(FT.MEASURE_COLUMNS)
    )
    measures = ", ".join(FT.MEASURE_COLUMNS)
    return f"""
WITH both_tables AS (
  SELECT SK_ID_CURR, TRUE AS labelled, TARGET, {measures} FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, FALSE AS labelled, CAST(NULL AS INTEGER) AS TARGET, {measures} FROM application_test
)
SELECT SK_ID_CURR, labelled, TARGET, {parsed},
       list_filter([{invalid}], lambda x: x IS NOT NULL) AS invalid_columns
FROM both_tables
"""


TYPE_APPLICATION_MEASURES_SQL = _type_measures_sql()


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six compact features of each labelled applicant as one ordered
    array.  Rows with a null feature get no vector; they are written to a
    report with the names of their null features."""
    features = training_features(spark, data_dir)
    out = output_dir(spark, "assemble_feature_vectors")
    features.write.mode("overwrite").parquet(f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    FT.incomplete_rows(stored).write.mode("overwrite").parquet(f"{out}/left_out")
    return FT.complete_rows(stored).select(KEY, "TARGET", FT.feature_array().alias("features"))


ASSEMBLE_FEATURE_VECTORS_SQL = (
    "SELECT SK_ID_CURR, TARGET, [EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, late_loan_ratio, avg_DAYS_CREDIT, "
    "credit_over_income] AS features FROM (" + compact_features_sql() + ") "
    "WHERE avg_DAYS_CREDIT IS NOT NULL AND credit_over_income IS NOT NULL"
)


DESCRIBED_COLUMNS = (*FT.COMPACT_FEATURES, "TARGET")


def describe(df: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each
    column as one row per column (one aggregate pass, numeric results)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each compact feature and the label."""
    return describe(training_features(spark, data_dir))


def _describe_sql() -> str:
    parts = []
    for c in DESCRIBED_COLUMNS:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(COUNT({v}) AS BIGINT) AS count, AVG({v}) AS mean, "
            f"STDDEV_SAMP({v}) AS stddev, MIN({v}) AS min, MAX({v}) AS max FROM f"
        )
    return "WITH f AS (" + compact_features_sql() + ")\n" + "\nUNION ALL\n".join(parts)


DESCRIBE_FEATURES_SQL = _describe_sql()
