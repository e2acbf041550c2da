"""Moving-average forecasting jobs against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from revwise.operators import backtest as B
from revwise.plans import forecasting as P

CASES = [
    (P.forecast_moving_average, P.FORECAST_MOVING_AVERAGE_SQL, ["series_id", "step"]),
    (P.validate_requests, P.VALIDATE_REQUESTS_SQL, ["request_id"]),
    (P.answer_requests_moving_average, P.ANSWER_REQUESTS_MOVING_AVERAGE_SQL, ["request_id"]),
    (P.request_histories, P.REQUEST_HISTORIES_SQL, ["request_id", "date"]),
    (P.backtest_folds, P.BACKTEST_FOLDS_SQL, ["series_id", "block"]),
    (P.backtest_moving_average, P.BACKTEST_MOVING_AVERAGE_SQL, ["series_id", "fold_start"]),
    (P.backtest_error_metrics, P.BACKTEST_ERROR_METRICS_SQL, ["series_id"]),
    (P.resample_30_day, P.RESAMPLE_30_DAY_SQL, ["series_id", "bucket_start"]),
    (P.forecast_all_month_ends, P.FORECAST_ALL_MONTH_ENDS_SQL, ["series_id", "as_of"]),
    (P.forecast_with_range, P.FORECAST_WITH_RANGE_SQL, ["series_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, key):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql, key)


@pytest.mark.parametrize("job,sql,key", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, sf_odd, job, sql, key):
    assert_same(job(spark, sf_odd), duck(sf_odd), sql, key)


def _series(spark, values, start="2019-01-01"):
    rows = [("s", i, float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_id string, i int, revenue double")
    return df.select("series_id", F.date_add(F.lit(start).cast("date"), F.col("i")).alias("date"),
                     "revenue")


def _dense_1_to_150(spark):
    df = spark.range(150).select(F.lit("s").alias("series_id"),
                                 F.date_add(F.lit("2019-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
                                 (F.col("id") + 1).cast("decimal(28,2)").alias("revenue"))
    return df, F.lit("2019-05-30").cast("date")


def test_thirty_day_buckets_of_one_to_150(spark):
    dense, end = _dense_1_to_150(spark)
    rows = B.thirty_day_buckets(dense, end).orderBy("bucket_start").collect()
    assert [float(r.revenue) for r in rows] == [465.0, 1365.0]
