"""Random forests on the guidance window features, with Spark ML.

Each of the guidance series, eleven at most, has a forest of its own; a pooled forest
serves all series together, with the series as a one-hot feature. Spark ML fits a single
small forest in many short jobs, so the fits of different series and folds are submitted
side by side and share the cluster.

The number of trees is chosen by the mean R squared of five held-out folds. One forest
per fold scores all sizes at once, as its first trees are a smaller forest. Spark splits
on squared error only, so the criterion has one value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwise.operators.features import FEATURES

TREE_GRID = (10, 15, 20, 25)
CRITERION = "squared_error"
N_FOLDS = 5
SEED = 42
# Fits submitted at once.
SIDE_BY_SIDE = 8


def side_by_side(fn: Callable, items: Iterable) -> list:
    """``fn`` of every item, in order, with the Spark jobs of several running together."""
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return list(pool.map(fn, items))


def with_folds(rows: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """A ``fold`` column from a seeded hash of each row's key; reruns agree."""
    return rows.withColumn("fold", F.pmod(F.xxhash64("series_id", "date", F.lit(seed)), n_folds).cast("int"))


def fit_forest(rows: DataFrame, n_trees: int, max_depth: int = 8, seed: int = SEED) -> PipelineModel:
    """A forest for the rows of one series, which are few enough for one partition."""
    forest = RandomForestRegressor(labelCol="y", featuresCol="features", featureSubsetStrategy="all", maxDepth=max_depth,
                                   numTrees=n_trees, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=[*FEATURES], outputCol="features"), forest]).fit(rows.coalesce(1))


def fold_scores(rows: DataFrame, fold: int, grid: tuple[int, ...] = TREE_GRID) -> dict[int, float]:
    """R squared of every forest size on one fold, learned from the others; empty where either side is too small."""
    sizes = {r.test: r.n for r in rows.groupBy((F.col("fold") == fold).alias("test")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if min(sizes.get(True, 0), sizes.get(False, 0)) < 2:
        return {}
    assembler, forest = fit_forest(rows.where(F.col("fold") != fold), max(grid), seed=SEED + fold).stages
    scored = assembler.transform(rows.where(F.col("fold") == fold)).select("y", "features")
    for i, tree in enumerate(forest.trees):
        scored = tree.setPredictionCol(f"tree_{i}").transform(scored)
    errors = [F.sum((sum(F.col(f"tree_{i}") for i in range(k)) / k - F.col("y")) ** 2).alias(str(k)) for k in grid]
    found = scored.agg(F.var_pop("y").alias("spread"), F.count(F.lit(1)).alias("n"), *errors).first()
    return {k: 1 - found[str(k)] / (found.spread * found.n) for k in grid} if found.spread else {}


def choose(scores: dict[int, float]) -> tuple[int, float]:
    """Best tree count by R squared; ties go to fewer trees."""
    return min(scores.items(), key=lambda item: (-item[1] if math.isfinite(item[1]) else math.inf, item[0]))


def search(rows: DataFrame, series: list[str], grid: tuple[int, ...] = TREE_GRID) -> dict[str, dict[int, float]]:
    """Mean R squared over the folds of every forest size, for each series; NaN where no fold could be scored."""
    tries = [(name, fold) for name in series for fold in range(N_FOLDS)]
    found = side_by_side(lambda item: fold_scores(rows.where(F.col("series_id") == item[0]), item[1], grid), tries)
    scores: dict[str, dict[int, float]] = {}
    for name in series:
        own = [s for (of, _), s in zip(tries, found, strict=True) if of == name and s]
        scores[name] = {k: sum(s[k] for s in own) / len(own) if own else math.nan for k in grid}
    return scores


TUNE_SCHEMA = "series_id string, n_rows bigint, criterion string, num_trees int, cv_r2 double, grid string"
TRAIN_SCHEMA = ("series_id string, as_of date, n_rows bigint, n_test bigint, criterion string, "
                "num_trees int, cv_r2 double, test_rmse double, runtime double, model string")


def pooled_pipeline(n_trees: int = 25, max_depth: int = 10, seed: int = SEED) -> Pipeline:
    """Spark ML forest over all series, the series one-hot encoded beside the features."""
    indexer = StringIndexer(inputCol="series_id", outputCol="series_index", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["series_index"], outputCols=["series_onehot"])
    assembler = VectorAssembler(inputCols=[*FEATURES], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="scaled", withMean=True, withStd=True)
    joined = VectorAssembler(inputCols=["scaled", "series_onehot"], outputCol="features")
    forest = RandomForestRegressor(labelCol="y", featuresCol="features", featureSubsetStrategy="all",
                                   maxDepth=max_depth, numTrees=n_trees, seed=seed)
    return Pipeline(stages=[indexer, onehot, assembler, scaler, joined, forest])
