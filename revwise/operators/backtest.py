"""Backtest folds, 30-day buckets and error metrics over dense daily series.

Folds are rows: each series gets its origins as rows, so one pass of a model
over the origin table backtests every series and fold at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwise.functions.columns import money_sum

BLOCK_DAYS = 30
N_BLOCKS = 4


def backtest_blocks(dense: DataFrame, end: Column, block_days: int = BLOCK_DAYS,
                    n_blocks: int = N_BLOCKS) -> DataFrame:
    """The last ``n_blocks`` blocks of ``block_days`` days of every series.

    Block 1 is the oldest; blocks 2 and later are test folds, each trained on
    all days before its first day. Columns: series_id, block, first_day,
    last_day, revenue, is_test.
    """
    span = block_days * n_blocks
    back = F.datediff(end, F.col("date"))
    recent = dense.where(back < span).withColumn(
        "block", (F.lit(n_blocks) - F.floor(back / block_days)).cast("int"))
    out = recent.groupBy("series_id", "block").agg(money_sum("revenue").alias("revenue"))
    first =F.date_add(F.date_sub(end, span - 1), (F.col("block") - 1) * block_days)
    return out.select("series_id", "block", first.alias("first_day"),
                      F.date_add(first, block_days - 1).alias("last_day"), "revenue",
                      (F.col("block") > 1).alias("is_test"))


def fold_origins(blocks: DataFrame) -> DataFrame:
    """(series_id, fold_start, as_of, actual) for every test block."""
    tests = blocks.where("is_test")
    return tests.select("series_id", F.col("first_day").alias("fold_start"),
                        F.date_sub("first_day", 1).alias("as_of"),
                        F.col("revenue").cast("double").alias("actual"))


def score_folds(folds: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join fold actuals to forecast totals; add abs_error and the per-series mae.

    ``forecasts`` holds (series_id, as_of, forecast_total).
    """
    joined = folds.join(forecasts, ["series_id", "as_of"], "left")
    per_series = Window.partitionBy("series_id")
    return (joined
            .select("series_id", "fold_start", "as_of", "actual",
                    F.col("forecast_total").alias("forecast"))
            .withColumn("abs_error", F.abs(F.col("forecast") - F.col("actual")))
            .withColumn("mae", F.avg("abs_error").over(per_series)))


def error_metrics(scored: DataFrame, group_cols: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Mean absolute error and root mean squared error rounded half to even."""
    err = F.col("forecast") - F.col("actual")
    return scored.groupBy(*group_cols).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.bround(F.sqrt(F.avg(err * err)), 0).cast("bigint").alias("rmse"))


def thirty_day_buckets(dense: DataFrame, end: Column, holdout_days: int = 90,
                       bucket_days: int = BLOCK_DAYS) -> DataFrame:
    """Whole ``bucket_days`` buckets of each series' history before the last ``holdout_days``.

    History is every day up to ``end - holdout_days``; its first ``len % 30``
    days are dropped so that buckets end on the history's last day.
    """
    hist_end = F.date_sub(end, holdout_days)
    hist = dense.where(F.col("date") <= hist_end)
    back = F.datediff(hist_end, F.col("date"))
    per_series = Window.partitionBy("series_id")
    hist = hist.withColumn("_len", F.count(F.lit(1)).over(per_series))
    full = F.floor(F.col("_len") / bucket_days) * bucket_days
    kept = hist.where(back < full).withColumn("_b", F.floor(back / bucket_days))
    out = kept.groupBy("series_id", "_b").agg(F.min("date").alias("bucket_start"),
                                              money_sum("revenue").alias("revenue"))
    return out.select("series_id", "bucket_start", "revenue")
