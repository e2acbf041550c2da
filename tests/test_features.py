"""Guidance series, window features and lag rows against DuckDB, plus frame-edge laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, spark_rows
from revwise.operators import features as FT
from revwise.plans import features as P

CASES = [
    (P.series_collection, P.SERIES_COLLECTION_SQL, ["series_id", "date"]),
    (P.feature_matrix, P.FEATURE_MATRIX_SQL, ["series_id", "date"]),
    (P.scoring_features, P.SCORING_FEATURES_SQL, ["series_id", "date"]),
    (P.standardize_features, P.STANDARDIZE_FEATURES_SQL, ["series_id", "date"]),
    (P.lag_matrix, P.LAG_MATRIX_SQL, ["series_id", "date"]),
    (P.request_feature_rows, P.REQUEST_FEATURE_ROWS_SQL, ["request_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, key):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, sf_odd, job, sql, key):
    assert_same(job(spark, sf_odd), duck(sf_odd), sql, key)


def _ones(spark, days=400):
    df = spark.range(days).select(
        F.lit("s").alias("series_id"), F.date_add(F.lit("2019-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        *[F.lit(1).cast("bigint").alias(c) for c in FT.ACTIVITY_COLUMNS],
        F.lit("x").alias("year_month"), F.lit(1).cast("decimal(28,2)").alias("revenue"), F.col("id").alias("i"))
    return df


def test_frame_edges_on_constant_series(spark):
    coll = _ones(spark)
    feats = {r.date: r for r in FT.window_features(coll.drop("i")).collect()}
    start = coll.select(F.min("date")).collect()[0][0]
    import datetime as dt
    day = lambda n: feats[start + dt.timedelta(days=n)]
    assert day(1).previous_7 == 1
    assert day(335).previous_year == 0 and day(336).previous_year == 1 and day(365).previous_year == 30
    assert day(371).y == 29


def test_training_rows_drop_empty_first_day_and_tail(spark):
    coll = _ones(spark).drop("i")
    scoring = FT.scoring_features(coll)
    training = FT.feature_matrix(coll)
    assert scoring.count() == 399
    assert training.count() == 369
    assert {r.y for r in training.collect()} == {30.0}


def test_lag_law_on_one_to_eight(spark):
    dense = spark.range(8).select(F.lit("s").alias("series_id"),
                                  F.date_add(F.lit("2019-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
                                  (F.col("id") + 1).cast("double").alias("revenue"))
    rows = FT.lag_matrix(dense, F.lit("2019-01-08").cast("date")).orderBy("date").collect()
    assert [(list(r.lags), r.target) for r in rows] == [
        ([1.0, 2.0, 3.0, 4.0, 5.0], 6.0), ([2.0, 3.0, 4.0, 5.0, 6.0], 7.0),
        ([3.0, 4.0, 5.0, 6.0, 7.0], 8.0), ([4.0, 5.0, 6.0, 7.0, 8.0], None)]


def test_sample_and_split_counts(spark, sf_mid):
    training = P.feature_matrix(spark, sf_mid).cache()
    n = {r.series_id: r["count"] for r in training.groupBy("series_id").count().collect()}
    sample = P.sample_training_rows(spark, sf_mid)
    got = {r.series_id: r["count"] for r in sample.groupBy("series_id").count().collect()}
    assert got == {k: round(0.3 * v) for k, v in n.items() if round(0.3 * v) > 0}
    assert sample.join(training, ["series_id", "date"], "left_anti").count() == 0
    again = spark_rows(P.sample_training_rows(spark, sf_mid))
    assert sorted(again) == sorted(spark_rows(sample))
    split = P.split_feature_rows(spark, sf_mid)
    tests = {r.series_id: r["count"] for r in split.where("split = 'test'").groupBy("series_id").count().collect()}
    import math
    assert tests == {k: math.ceil(0.25 * v) for k, v in n.items()}
    assert split.count() == training.count()


def test_standardized_columns_have_mean_zero(spark, sf_mid):
    z = P.standardize_features(spark, sf_mid)
    stats = z.groupBy("series_id").agg(*[F.avg(c).alias(c) for c in FT.FEATURES]).collect()
    for r in stats:
        for c in FT.FEATURES:
            assert abs(r[c]) < 1e-9


def test_lags_of_several_columns_flatten_day_by_day(spark):
    dense = spark.range(7).select(F.lit("s").alias("series_id"),
                                  F.date_add(F.lit("2019-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
                                  (F.col("id") + 1).cast("double").alias("revenue"),
                                  ((F.col("id") + 1) * 10).cast("bigint").alias("views"))
    rows = FT.lag_matrix(dense, F.lit("2019-01-07").cast("date"), n_lags=2, extra_cols=("views",))
    first = rows.orderBy("date").collect()[0]
    assert list(first.lags) == [1.0, 10.0, 2.0, 20.0] and first.target == 3.0
