"""Choosing a training set, a feature set and the settings of the forest."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import keyed_uniform
from riskframe.operators import metrics as M
from riskframe.operators import models as ML
from riskframe.operators import sampling as S
from riskframe.operators.features import COMPACT_FEATURES, LABEL, complete_rows
from riskframe.operators.history import KEY
from riskframe.operators.oversampling import oversample
from riskframe.plans.all_tables import build_all_tables_features, feature_names
from riskframe.plans.modelling import FOREST_SHARE, stored_features
from riskframe.plans.wide_features import build_wide_features
from riskframe.runtime import output_dir

FOLDS = 5
TREES, DEPTHS = (20, 100), (5, 10)
AT_ONCE = 4  # forests trained side by side


def oversample_minority(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """New late-payer rows between existing ones, as many as make both classes
    equal.  ``<out>/balanced``, a new folder, holds them together with the
    existing rows."""
    out = out or output_dir(spark, "oversample_minority")
    rows = complete_rows(stored_features(spark, data_dir, "oversample_minority"))
    oversample(rows).write.parquet(f"{out}/new_rows")
    new = spark.read.parquet(f"{out}/new_rows")
    balanced = rows.unionByName(new.withColumn(LABEL, F.lit(1)).drop("weight"), allowMissingColumns=True)
    balanced.write.parquet(f"{out}/balanced")
    return new


def cross_validate_forest(
    spark: SparkSession, data_dir: str, trees: Sequence[int] = TREES, depths: Sequence[int] = DEPTHS, folds: int = FOLDS
) -> DataFrame:
    """ROC area of the random forest on each fold for each number of trees and
    depth, trained on the other folds; ``best`` marks the setting with the
    largest mean area (ties: fewer trees, then smaller depth).

    All settings share one stored table, whose folds depend on ids alone."""
    out = output_dir(spark, "cross_validate_forest")
    rows = complete_rows(stored_features(spark, data_dir, "cross_validate_forest"))
    fold = F.floor(keyed_uniform("fold", KEY) * folds).cast("int") + 1
    ML.assemble(rows).select(KEY, LABEL, "features", fold.alias("fold")).write.parquet(f"{out}/folds")
    rows = spark.read.parquet(f"{out}/folds")

    def run(setting: tuple[int, int, int]) -> None:
        number, depth, k = setting
        train = S.undersample(rows.where(F.col("fold") != k), KEY, FOREST_SHARE)
        scored = ML.score(ML.fit(ML.random_forest(number, depth), train), rows.where(F.col("fold") == k), (LABEL,))
        setting_columns = [F.lit(x).alias(c) for c, x in zip(("num_trees", "max_depth", "fold"), setting)]
        scored.select(*setting_columns, LABEL, "score").write.parquet(f"{out}/scores/{number}-{depth}-{k}")

    settings = [s for s in product(trees, depths, range(1, folds + 1)) if not rows.where(F.col("fold") == s[2]).isEmpty()]
    with ThreadPool(AT_ONCE) as pool:
        pool.map(run, settings)
    group = ["num_trees", "max_depth", "fold"]
    scores = spark.read.parquet(*[f"{out}/scores/{n}-{d}-{k}" for n, d, k in settings])
    sizes = scores.groupBy(*group).agg(F.count(F.lit(1)).alias("test_rows"), F.sum(LABEL).alias("positives"))
    areas = sizes.join(M.curve_areas(scores, group, "score", LABEL), group).drop("area_under_pr")
    areas = areas.withColumn("mean_area", F.avg("area_under_roc").over(Window.partitionBy("num_trees", "max_depth")))
    # One row per setting and fold.
    order = Window.orderBy(F.desc_nulls_last("mean_area"), "num_trees", "max_depth")
    return areas.withColumn("best", F.dense_rank().over(order) == 1)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the random forest on the six compact features, the
    22 wide ones and those of all tables, for the same applicants, split and
    undersampling; ``best`` marks the largest ROC area.  A null feature is 0."""
    out = output_dir(spark, "compare_feature_sets")
    tables = {
        "compact": stored_features(spark, data_dir, "compare_feature_sets"),
        "wide": build_wide_features(spark, data_dir),
        "all_tables": build_all_tables_features(spark, data_dir),
    }
    rows = tables["wide"].select(KEY, LABEL)
    for name, table in tables.items():
        lists = [c for c in feature_names(table) if isinstance(table.schema[c].dataType, T.ArrayType)]
        numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feature_names(table) if c not in lists]
        rows = rows.join(table.select(KEY, F.concat(F.array(*numbers), *lists).alias(name)), KEY)
    S.rebalance(rows, KEY, FOREST_SHARE).write.parquet(f"{out}/rows")
    rows, result = spark.read.parquet(f"{out}/rows"), None
    for name, table in tables.items():
        sides = rows.select(KEY, LABEL, "side", "kept", array_to_vector(name).alias("features"))
        model = ML.fit(ML.random_forest(), sides.where("side = 'train' and kept"))
        scored = M.evaluate_binary(ML.score(model, sides.where("side = 'test'"), (KEY, LABEL)))
        scored = scored.select(F.lit(name).alias("feature_set"), F.lit(len(feature_names(table))).alias("feature_count"), "*")
        result = scored if result is None else result.unionByName(scored)
    order = Window.orderBy(F.desc_nulls_last("area_under_roc"), "feature_set")  # three rows
    return result.withColumn("best", F.row_number().over(order) == 1)
