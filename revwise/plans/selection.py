"""Forecasts by the model that suits each series best.

All candidates are backtested on every series. The most accurate one is fitted again on
the whole history, and where that fails the next best takes its place. Saved models of
all kinds share one store.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwise.models import arima as AR
from revwise.models import boosting as BT
from revwise.models import moving_average as MA
from revwise.plans import models as M
from revwise.plans.common import Series, load_series
from revwise.plans.forecasting import MA_MODEL_VERSION, last_day_origins
from revwise.session import materialize, work_dir
from revwise.sources import models as MS
from revwise.sources import runlog

FOLDS = 3


def _moving_average(series: Series, origins: DataFrame) -> DataFrame:
    lags = MA.origin_windows(series.daily, origins)
    total = F.aggregate(MA.recursive_mean(F.col("lags")), F.lit(0.0), lambda a, b: a + b)
    return lags.select("series_id", "as_of", F.to_json(F.struct("lags")).alias("model"), total.alias("forecast_total"))


def _boosted_trees(series: Series, origins: DataFrame) -> DataFrame:
    fitted = M._grouped(M.origin_histories(series, origins), BT.grouped_fit(), BT.MODEL_SCHEMA)
    return fitted.select("series_id", "as_of", "model").join(M.boosted_totals(series, origins), ["series_id", "as_of"])


def _arima(series: Series, origins: DataFrame) -> DataFrame:
    parameters = F.to_json(F.struct("arima_order", "const", "ar", "ma", "level", "recent", "shocks"))
    total = F.aggregate(AR.forecasts(), F.lit(0.0), lambda a, b: a + b)
    return M.arima_fits(series, origins).select("series_id", "as_of", parameters.alias("model"), total.alias("forecast_total"))


# Version of each candidate and its fit, which returns series_id, as_of, model (JSON) and forecast_total, null where it
# fails. Of equally accurate ones the first is taken.
CANDIDATES = {"moving_average": (MA_MODEL_VERSION, _moving_average), "boosted_trees": (M.BOOSTED_VERSION, _boosted_trees),
              "arima": (M.ARIMA_VERSION, _arima)}


def ranked_models(errors: DataFrame, preference: list[str]) -> DataFrame:
    """Candidates of every series by backtest error: series_id, model, mae and place, from 1.

    ``errors`` has one row per series, fold and model, as ``backtest_models`` returns it. A
    model counts only if all folds were scored. The first of ``preference`` comes last
    where it does not count, so that every series has a model.
    """
    order = F.array_position(F.array(*map(F.lit, preference)), F.col("model"))
    counts = F.col("n_scored") == FOLDS
    models = errors.select("series_id", "model", F.when(counts, F.col("mae")).alias("mae"), order.alias("order")).distinct()
    by_error = Window.partitionBy("series_id").orderBy(F.asc_nulls_last("mae"), "order")
    return (models.where(F.col("mae").isNotNull() | (F.col("order") == 1))
            .select("series_id", "model", "mae", F.row_number().over(by_error).alias("place")))


def fit_best(spark: SparkSession, series: Series, origins: DataFrame, ranked: DataFrame, root: str,
             candidates: dict[str, tuple[str, Callable[[Series, DataFrame], DataFrame]]]) -> DataFrame:
    """Fit, save and log the best model of every origin's series that can be fitted.

    Returns series_id, as_of, model, mae and forecast_total. Fits that fail leave their
    series to the candidate of the next place.
    """
    waiting, found = materialize(origins.join(ranked, "series_id")), []
    for place in range(1, len(candidates) + 1):
        for name, (version, fit) in candidates.items():
            start = time.perf_counter()
            chosen = waiting.where((F.col("place") == place) & (F.col("model") == name)).select("series_id", "as_of", "mae")
            if chosen.isEmpty():
                continue
            fitted = fit(series, chosen.select("series_id", "as_of")).join(chosen, ["series_id", "as_of"])
            usable = F.col("forecast_total").isNotNull() & ~F.isnan("forecast_total")
            fitted = materialize(fitted.where(usable).withColumn("place", F.lit(place)))
            MS.save_model_rows(fitted, f"{root}/models", name, version)
            runlog.append_train_log(fitted, f"{root}/logs", country=F.col("series_id"), entry_date=F.col("as_of"), model_version=version,
                                    runtime=F.lit(time.perf_counter() - start), val_mae=F.col("mae"), error_kind=F.lit("backtest_mae"))
            found.append(fitted.select("series_id", "as_of", F.lit(name).alias("model"), "mae", "forecast_total"))
        done = found[0].select("series_id", "as_of")
        for part in found[1:]:
            done = done.union(part.select("series_id", "as_of"))
        waiting = materialize(waiting.join(done, ["series_id", "as_of"], "left_anti"))
        if waiting.isEmpty():
            break
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result


def forecast_with_best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each series' revenue of the next 30 days by its most accurate model in a backtest.

    The errors of all candidates are written to ``errors``.
    """
    s, root = load_series(spark, sf_dir), work_dir(spark, "forecast_with_best_model")
    M.backtest_models(s, M.BACKTESTED).write.parquet(f"{root}/errors")
    ranked = ranked_models(spark.read.parquet(f"{root}/errors"), list(CANDIDATES))
    best = fit_best(spark, s, last_day_origins(s), ranked, root, CANDIDATES)
    return best.select("series_id", "as_of", "model", "mae", "forecast_total")
