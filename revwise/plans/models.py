"""Model jobs: boosted trees, ARIMA and random forests, fitted, saved, logged and backtested.

Per-series fits run as grouped Spark tasks over (series_id, as_of) history
groups; pooled models over all series are single Spark ML fits. Every job
reads the whole invoice table and writes models and logs under a fresh
folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from revwise.functions.columns import ALL_SERIES
from revwise.models import arima as AR
from revwise.models import boosting as BT
from revwise.models import forest as FR
from revwise.models import moving_average as MA
from revwise.operators import backtest as B
from revwise.operators import features as FT
from revwise.operators import series as S
from revwise.operators.requests import OK
from revwise.plans.common import Series, load_series
from revwise.plans.features import activity_feature_rows
from revwise.plans.forecasting import last_day_origins, resolved_requests
from revwise.session import materialize, single_threaded_workers, work_dir
from revwise.sources import models as MS
from revwise.sources import runlog, tables

BOOSTED_VERSION = "1.1"
POOLED_VERSION = "pooled-1.1"
FOREST_VERSION = "rf-0.1"
IN_SAMPLE_MAE = "in_sample_mae"
LAGS = 5


def origin_histories(series: Series, origins: DataFrame) -> DataFrame:
    """(series_id, as_of, date, revenue) of each origin's dense history through as_of.

    Each origin is expanded into its own days and matched to the sparse daily
    totals on (series_id, date); the distinct origins are bounded by series
    x days whatever the number of requests behind them.
    """
    keys = origins.select("series_id", "as_of").distinct()
    days = keys.select("series_id", "as_of", F.explode(F.sequence(series.lo, F.col("as_of"))).alias("date"))
    joined = days.join(series.daily.select("series_id", "date", "revenue"), ["series_id", "date"], "left")
    return joined.select("series_id", "as_of", "date",
                         F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


def fit_partitions(df: DataFrame) -> int:
    """Partitions for CPU-heavy grouped fits: several per core of the cluster."""
    return max(8, df.sparkSession.sparkContext.defaultParallelism * 4)


def _grouped(histories: DataFrame, fn, schema: str, by: str = "as_of") -> DataFrame:
    """Run ``fn`` on every group of series_id and ``by``.

    The input is a few rows per group, so adaptive execution would merge the
    shuffle into a partition or two and run the heavy fits one after another;
    an explicit hash repartition by the group key keeps them spread over every
    core, and the grouping reuses that partitioning without another shuffle.
    """
    single_threaded_workers(histories.sparkSession)
    spread = histories.repartition(fit_partitions(histories), "series_id", by)
    return spread.groupBy("series_id", by).applyInPandas(fn, schema)


def boosted_paths(series: Series, origins: DataFrame) -> DataFrame:
    """30 recursive boosted-tree forecasts per origin, with the last refit's in-sample MAE.

    A series' origins of one quarter have histories of nearly the same length and are fitted together.
    """
    histories = origin_histories(series, origins).withColumn("quarter", F.trunc("as_of", "quarter"))
    return _grouped(histories, BT.grouped_recursive_forecast(), BT.FORECAST_SCHEMA, "quarter")


def forecast_boosted_recursive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each series' next 30 days by the refit-per-day boosted-tree forecast."""
    s = load_series(spark, sf_dir)
    return boosted_paths(s, last_day_origins(s)).select("series_id", "as_of", "step", "date", "forecast")


def boosted_training_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """In-sample MAE of the last refit of each series' recursive boosted forecast."""
    s = load_series(spark, sf_dir)
    paths = boosted_paths(s, last_day_origins(s))
    return paths.where(F.col("step") == 1).select("series_id", "as_of", "n_train_rows", "train_mae")


def train_boosted(spark: SparkSession, series: Series, origins: DataFrame, root: str,
                  version: str = BOOSTED_VERSION, is_test: bool = False) -> DataFrame:
    """Fit one boosted model per origin, save it keyed by series, date, version and flag, log it."""
    fitted = _grouped(origin_histories(series, origins), BT.grouped_fit(), BT.MODEL_SCHEMA)
    MS.save_model_rows(fitted, f"{root}/models", "boosted", version, is_test)
    saved = MS.load_model_rows(spark, f"{root}/models", "boosted", version, is_test)
    runlog.append_train_log(saved, f"{root}/logs", country=F.col("series_id"), entry_date=F.col("as_of"),
                            model_version=version, runtime=F.col("runtime"), train_mae=F.col("train_mae"),
                            error_kind=F.lit(IN_SAMPLE_MAE), is_test=is_test)
    return saved.select("series_id", "as_of", "n_train_rows", F.col("version").alias("model_version"),
                        "runtime")


def train_boosted_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The service's boosted model for every series as of the last day: fit, save, log."""
    s = load_series(spark, sf_dir)
    return train_boosted(spark, s, last_day_origins(s), work_dir(spark, "train_boosted_models"))


def answer_requests_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer every request with the boosted model refitted on its history, and log it.

    Requests with equal series and as-of date share one fit.
    """
    s = load_series(spark, sf_dir)
    out_dir = work_dir(spark, "answer_requests_boosted")
    resolved = resolved_requests(spark, sf_dir, s)
    ok = resolved.where(F.col("status") == OK)
    start = time.perf_counter()
    paths = boosted_paths(s, ok)
    totals = paths.groupBy("series_id", "as_of").agg(F.sum("forecast").alias("forecast_sum"),
                                                     F.first("train_mae").alias("train_mae"))
    answers = resolved.join(totals, ["series_id", "as_of"], "left").select(
        "request_id", "status", "series_id", "as_of", F.date_add("as_of", 30).alias("period_end"),
        F.col("forecast_sum").cast("bigint").alias("forecast_total"),
        F.col("train_mae").alias("prediction_error"),
        F.when(F.col("train_mae").isNotNull(), F.lit(IN_SAMPLE_MAE)).alias("error_kind"))
    answers.write.parquet(f"{out_dir}/answers")
    runtime = time.perf_counter() - start
    written = spark.read.parquet(f"{out_dir}/answers")
    runlog.append_predict_log(written.where(F.col("status") == OK), f"{out_dir}/logs",
                              forecast=F.col("forecast_total"), country=F.col("series_id"),
                              entry_date=F.col("as_of"), model_version=BOOSTED_VERSION, runtime=runtime,
                              error=F.col("prediction_error"), error_kind=F.col("error_kind"))
    return written


NO_MODEL = "no_model"


def weekly_origins(series: Series) -> DataFrame:
    """(series_id, as_of) of every series and each Sunday with at least one lag row before it."""
    first = F.next_day(F.date_add(series.lo, LAGS - 1), "Sun")
    sundays = F.when(first <= series.hi, F.sequence(first, series.hi, F.expr("INTERVAL 7 DAYS")))
    return series.daily.select("series_id").distinct().select("series_id", F.explode(sundays).alias("as_of"))


def saved_model_forecasts(origins: DataFrame, series: Series, models: DataFrame) -> DataFrame:
    """30-day totals from saved models for distinct origins (series_id, as_of), without fitting anything.

    ``models`` has series_id, as_of and model. An origin takes its series' newest model from
    its day or before. Returns series_id, as_of, model_date and forecast_total; origins
    older than every model of their series have no row.
    """
    dates = models.select("series_id", F.col("as_of").alias("model_date"))
    chosen = (origins.join(dates, "series_id").where("model_date <= as_of")
              .groupBy("series_id", "as_of").agg(F.max("model_date").alias("model_date")))
    days = chosen.select("series_id", "as_of", F.explode(F.sequence(F.date_sub("as_of", LAGS - 1), F.col("as_of"))).alias("date"))
    recent = (days.join(series.daily.select("series_id", "date", "revenue"), ["series_id", "date"], "left")
              .groupBy("series_id", "as_of")
              .agg(F.sort_array(F.collect_list(F.struct("date", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))))
                   ["revenue"].alias("recent")))
    scored = (chosen.join(recent, ["series_id", "as_of"])
              .join(models.select("series_id", F.col("as_of").alias("model_date"), "model"), ["series_id", "model_date"]))
    totals = scored.groupBy("series_id", "model_date").applyInPandas(BT.saved_model_totals(), BT.TOTAL_SCHEMA)
    return chosen.join(totals, ["series_id", "as_of"])


def saved_model_answers(resolved: DataFrame, series: Series, models: DataFrame) -> DataFrame:
    """Answer resolved requests from saved models; an ok request without one gets the status no_model."""
    origins = resolved.where(F.col("status") == OK).select("series_id", "as_of").distinct()
    answers = resolved.join(saved_model_forecasts(origins, series, models), ["series_id", "as_of"], "left")
    status = F.when((F.col("status") == OK) & F.col("model_date").isNull(), F.lit(NO_MODEL)).otherwise(F.col("status"))
    answered = F.col("model_date").isNotNull()
    return answers.select("request_id", status.alias("status"), F.when(answered, F.col("series_id")).alias("series_id"),
                          F.when(answered, F.col("as_of")).alias("as_of"), "model_date",
                          F.col("forecast_total").cast("bigint").alias("forecast_total"))


def answer_requests_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a boosted model per series and week, then answer every request from them and log it."""
    s = load_series(spark, sf_dir)
    root = work_dir(spark, "answer_requests_saved_models")
    train_boosted(spark, s, weekly_origins(s), root)
    models = MS.load_model_rows(spark, f"{root}/models", "boosted", BOOSTED_VERSION)
    start = time.perf_counter()
    answers = saved_model_answers(resolved_requests(spark, sf_dir, s), s, models)
    answers.write.parquet(f"{root}/answers")
    written = spark.read.parquet(f"{root}/answers")
    runlog.append_predict_log(written.where(F.col("status") == OK), f"{root}/logs", forecast=F.col("forecast_total"),
                              country=F.col("series_id"), entry_date=F.col("as_of"), model_version=BOOSTED_VERSION,
                              runtime=time.perf_counter() - start)
    return written


def train_pooled(rows: DataFrame, root: str) -> GBTRegressionModel:
    """Fit one Spark ML boosted-tree model to the lag rows of all series, save it and load it back."""
    gbt = GBTRegressor(labelCol="target", featuresCol="features", maxIter=100, maxDepth=3, stepSize=0.5,
                       minInstancesPerNode=200, featureSubsetStrategy="0.3", seed=42)
    gbt.fit(rows).write().save(f"{root}/model")
    return GBTRegressionModel.load(f"{root}/model")


def pooled_rows(series: Series) -> DataFrame:
    """Every series' rows of five lagged revenues that have a target."""
    rows = FT.lag_matrix(series.dense(), series.hi).where(F.col("target").isNotNull())
    return rows.withColumn("features", array_to_vector("lags"))


def fit_pooled_boosted_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One Spark ML boosted-tree regressor over every series' five-lag rows.

    Returns each training row with the model's prediction; the model is saved.
    """
    rows = pooled_rows(load_series(spark, sf_dir))
    model = train_pooled(rows, work_dir(spark, "fit_pooled_boosted_lags"))
    return model.transform(rows).select("series_id", "date", "target", "prediction")


def pooled_forecasts(lags: DataFrame, model: GBTRegressionModel | None, horizon: int = 30) -> DataFrame:
    """``horizon`` daily forecasts per row of ``lags`` (series_id, as_of, lags), all from one model.

    Every step predicts the next day of all series at once and pushes it into their latest
    values. Steps build one on the other, so the rows, one per series, are checkpointed
    every few steps. Without a model the forecasts are null.
    """
    rows = lags.withColumn("out", F.array().cast("array<double>"))
    for step in range(1, horizon + 1):
        if model is None:
            rows = rows.withColumn("prediction", F.lit(None).cast("double"))
        else:
            rows = model.transform(rows.withColumn("features", array_to_vector("lags"))).drop("features")
        following = F.array("prediction")
        rows = rows.select("series_id", "as_of", F.concat(F.slice("lags", 2, LAGS - 1), following).alias("lags"), F.concat("out", following).alias("out"))
        if step % 5 == 0:
            rows = materialize(rows)
    steps = rows.select("series_id", "as_of", F.posexplode("out").alias("step", "forecast"))
    return steps.select("series_id", "as_of", (F.col("step") + 1).alias("step"), F.date_add("as_of", F.col("step") + 1).alias("date"), "forecast")


def forecast_pooled_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each series' next 30 days from one boosted-tree model that was trained on all series and saved."""
    s, root = load_series(spark, sf_dir), work_dir(spark, "forecast_pooled_boosted")
    start = time.perf_counter()
    rows = materialize(pooled_rows(s))
    model = None if rows.isEmpty() else train_pooled(rows, root)
    trained = spark.range(1).select(F.lit(ALL_SERIES).alias("country"), s.hi.alias("as_of"))
    runlog.append_train_log(materialize(trained), f"{root}/logs", country=F.col("country"), entry_date=F.col("as_of"),
                            model_version=POOLED_VERSION, runtime=F.lit(time.perf_counter() - start))
    return pooled_forecasts(MA.origin_windows(s.daily, last_day_origins(s), n_steps=LAGS), model)


ARIMA_VERSION = "arima-1.0"


def arima_fits(series: Series, origins: DataFrame) -> DataFrame:
    """Parameter rows of every origin, written once: fits are the costly part of all that follows."""
    return materialize(_grouped(origin_histories(series, origins), AR.grouped_fit(), AR.FIT_SCHEMA))


def fit_arima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ARIMA(1,0,5) per series as of the last day, (1,1,3) when that fit fails."""
    s = load_series(spark, sf_dir)
    return arima_fits(s, last_day_origins(s))


def forecast_arima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """30 daily ARIMA forecasts per series after its last day, from the stored parameters of one fit."""
    return AR.forecast_steps(fit_arima(spark, sf_dir))


def arima_standard_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standard errors of the fitted constant and of the process mean of each series' ARIMA model."""
    return fit_arima(spark, sf_dir).select("series_id", "as_of", "status", "arima_order", "const", "const_se", "mean", "mean_se")


def boosted_totals(series: Series, origins: DataFrame) -> DataFrame:
    """Boosted-tree 30-day total of every origin."""
    return boosted_paths(series, origins).groupBy("series_id", "as_of").agg(F.sum("forecast").alias("forecast_total"))


def arima_totals(series: Series, origins: DataFrame) -> DataFrame:
    """ARIMA 30-day total of every origin; null where no fit succeeded."""
    total = F.aggregate(AR.forecasts(), F.lit(0.0), lambda a, b: a + b)
    return arima_fits(series, origins).select("series_id", "as_of", total.alias("forecast_total"))


def moving_average_totals(series: Series, origins: DataFrame) -> DataFrame:
    """Moving-average 30-day total of every origin."""
    return MA.forecast_totals(series.daily, origins)


BACKTESTED = {"moving_average": moving_average_totals, "boosted_trees": boosted_totals, "arima": arima_totals}


def backtest_models(series: Series, models: dict[str, Callable[[Series, DataFrame], DataFrame]]) -> DataFrame:
    """30-day totals of each named model from three origins per series, against actuals.

    A model takes the series and their origins (series_id, as_of) and returns
    series_id, as_of and forecast_total. The result has a row per series, fold and
    model: forecast and abs_error are null where the model gave none, mae is its mean
    absolute error over the series' other folds, and n_scored counts those.
    """
    folds = B.fold_origins(B.backtest_blocks(series.dense(), series.hi))
    scored = [folds.join(total(series, folds).select("series_id", "as_of", F.col("forecast_total").cast("double").alias("forecast")),
                         ["series_id", "as_of"], "left").withColumn("model", F.lit(name)) for name, total in models.items()]
    scored = reduce(DataFrame.unionByName, scored).withColumn("abs_error", F.abs(F.col("forecast") - F.col("actual")))
    own = Window.partitionBy("series_id", "model")
    return scored.select("series_id", "model", "fold_start", "as_of", "actual", "forecast", "abs_error",
                         F.avg("abs_error").over(own).alias("mae"), F.count("abs_error").over(own).alias("n_scored"))


def compare_models_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moving-average, boosted-tree and ARIMA totals of every series and fold, with their errors."""
    return backtest_models(load_series(spark, sf_dir), BACKTESTED)


def _forest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training feature rows, checkpointed: bounded by series x days and read
    by both sides of the split join and by the fits."""
    return materialize(FT.feature_matrix(FT.series_collection(tables.invoice_lines(spark, sf_dir))))


def _series_sizes(rows: DataFrame) -> dict[str, Row]:
    """Rows and last day of every series; the guidance series are eleven at most."""
    sizes = rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"), F.max("date").alias("as_of"))
    return {r.series_id: r for r in sizes.orderBy("series_id").collect()}


def tune_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each guidance series' forest criterion and tree count by five-fold CV R squared."""
    rows = FR.with_folds(_forest_rows(spark, sf_dir))
    sizes, found = _series_sizes(rows), []
    for name, scores in FR.search(rows, list(sizes)).items():
        grid = ";".join(f"{FR.CRITERION}/{n}={s:.6f}" for n, s in scores.items())
        found.append((name, sizes[name].n_rows, FR.CRITERION, *FR.choose(scores), grid))
    return spark.createDataFrame(found, FR.TUNE_SCHEMA)


def train_forests(spark: SparkSession, rows: DataFrame, root: str, version: str = FOREST_VERSION,
                  is_test: bool = False) -> DataFrame:
    """Search, score, refit, save and log one forest per series of ``rows``.

    The grid is searched on the train split and the choice scored on the test split; a
    forest of that size is then fitted to every row and saved. The model store keeps the
    path of each.
    """
    start = time.perf_counter()
    rows = materialize(FR.with_folds(rows.join(FT.split_rows(rows, 0.25, seed=42), ["series_id", "date"])))
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    sizes = _series_sizes(rows)
    chosen = {name: FR.choose(scores) for name, scores in FR.search(train, list(sizes)).items()}
    folder = work_dir(spark, "forests")

    def fit(item: tuple[int, str]) -> tuple:
        number, name = item
        own, (n_trees, r2) = F.col("series_id") == name, chosen[name]
        scored = (None, 0)
        if not train.where(own).isEmpty():
            error = F.col("prediction") - F.col("y")
            scored = FR.fit_forest(train.where(own), n_trees).transform(test.where(own)).agg(F.sqrt(F.avg(error * error)), F.count(F.lit(1))).first()
        path = f"{folder}/{number}"
        FR.fit_forest(rows.where(own), n_trees).write().save(path)
        return (name, sizes[name].as_of, sizes[name].n_rows, scored[1], FR.CRITERION, n_trees, r2, scored[0], time.perf_counter() - start, path)

    trained = spark.createDataFrame(FR.side_by_side(fit, enumerate(sizes)), FR.TRAIN_SCHEMA)
    MS.save_model_rows(trained, f"{root}/models", "forest", version, is_test)
    saved = MS.load_model_rows(spark, f"{root}/models", "forest", version, is_test)
    runlog.append_train_log(saved, f"{root}/logs", country=F.col("series_id"), entry_date=F.col("as_of"),
                            model_version=version, runtime=F.col("runtime"), val_mae=F.col("test_rmse"),
                            error_kind=F.lit("holdout_rmse"), is_test=is_test)
    return saved


def train_forest_per_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-searched, refitted, saved and logged random forest of every guidance series."""
    root = work_dir(spark, "train_forest_per_series")
    saved = train_forests(spark, _forest_rows(spark, sf_dir), root)
    return saved.select("series_id", "as_of", "n_rows", "n_test", "criterion", "num_trees", "cv_r2",
                        "test_rmse", F.col("version").alias("model_version"), "runtime")


def forest_predictions(features: DataFrame, models: DataFrame) -> DataFrame:
    """(series_id, as_of, prediction) of feature rows by the saved forest of their series.

    ``models`` has series_id and model, the path of a saved pipeline; there are eleven at
    most. Each is loaded and scores its series' rows, however many, in Spark. Series
    without a model have no row.
    """
    scored = features.select("series_id", "as_of", F.lit(None).cast("double").alias("prediction")).limit(0)
    for row in models.select("series_id", "model").collect():
        own = features.where(F.col("series_id") == row.series_id)
        scored = scored.union(PipelineModel.load(row.model).transform(own).select("series_id", "as_of", "prediction"))
    return scored


def predict_forest_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each request's next 30-day revenue from its series' saved forest, logged.

    The forests are trained and saved first. Requests for the same series and day share
    one prediction.
    """
    root = work_dir(spark, "predict_forest_requests")
    # The costly count of distinct invoices and streams serves the training and the requests.
    activity = materialize(S.daily_activity(tables.invoice_lines(spark, sf_dir)))
    train_forests(spark, materialize(FT.feature_matrix(FT.activity_collection(activity))), root)
    models = MS.load_model_rows(spark, f"{root}/models", "forest", FOREST_VERSION)
    reqs = activity_feature_rows(spark, sf_dir, activity)
    distinct = materialize(reqs.where("found").select("series_id", "as_of", *FT.FEATURES).dropDuplicates(["series_id", "as_of"]))
    start = time.perf_counter()
    answers = reqs.join(forest_predictions(distinct, models), ["series_id", "as_of"], "left").select(
        "request_id", "series_id", "as_of", "found", F.col("prediction").alias("forecast_total"),
        F.when(F.col("prediction").isNotNull(), F.lit(FOREST_VERSION)).alias("model_version"))
    answers.write.parquet(f"{root}/answers")
    written = spark.read.parquet(f"{root}/answers")
    runlog.append_predict_log(written.where("forecast_total IS NOT NULL"), f"{root}/logs", forecast=F.col("forecast_total"),
                              country=F.col("series_id"), entry_date=F.col("as_of"),
                              model_version=FOREST_VERSION, runtime=time.perf_counter() - start)
    return written


def pooled_forest_all_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One Spark ML forest over all guidance series, the series a one-hot feature.

    Trained on the seeded train split; returns held-out RMSE, MAE and R
    squared per series and for all rows together (series_id null).
    """
    rows = _forest_rows(spark, sf_dir)
    data = rows.join(FT.split_rows(rows, 0.25, seed=42), ["series_id", "date"])
    FR.pooled_pipeline().fit(data.where(F.col("split") == "train")).write().save(
        path := f"{work_dir(spark, 'pooled_forest_all_series')}/model")
    return held_out_errors(PipelineModel.load(path).transform(data.where(F.col("split") == "test")))


def held_out_errors(scored: DataFrame) -> DataFrame:
    """Errors of ``prediction`` against ``y`` per series and for all rows together (series_id null)."""
    err = F.col("prediction") - F.col("y")
    return scored.rollup("series_id").agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err * err)).alias("test_rmse"), F.avg(F.abs(err)).alias("test_mae"),
        F.when(F.var_pop("y") > 0, 1 - F.avg(err * err) / F.var_pop("y")).alias("test_r2"))
