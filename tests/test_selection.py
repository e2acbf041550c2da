"""The best model of each series."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revwise.plans import forecasting, selection


def _errors(spark, rows):
    return spark.createDataFrame([(s, m, mae, n) for s, m, mae, n in rows for _ in range(3)], "series_id string, model string, mae double, n_scored int")


def test_ranking_breaks_ties_and_needs_all_folds(spark):
    errors = _errors(spark, [("tie", "arima", 2.0, 3), ("tie", "boosted_trees", 2.0, 3), ("tie", "moving_average", 2.0, 3),
                             ("part", "arima", 0.5, 2), ("part", "boosted_trees", 3.0, 3), ("part", "moving_average", 4.0, 3),
                             ("none", "arima", None, 0), ("none", "moving_average", 1.0, 1)])
    got = {}
    for r in selection.ranked_models(errors, list(selection.CANDIDATES)).orderBy("place").collect():
        got.setdefault(r.series_id, []).append((r.model, r.mae))
    assert got == {"tie": [("moving_average", 2.0), ("boosted_trees", 2.0), ("arima", 2.0)],
                   "part": [("boosted_trees", 3.0), ("moving_average", 4.0)], "none": [("moving_average", None)]}


def test_best_model_is_never_worse_than_the_moving_average(spark, sf_small):
    best = {r.series_id: r for r in selection.forecast_with_best_model(spark, sf_small).collect()}
    mean = {r.series_id: r.mae for r in forecasting.backtest_moving_average(spark, sf_small).collect()}
    total = {r.series_id: r.total for r in forecasting.forecast_moving_average(spark, sf_small).groupBy("series_id").agg(
        F.sum("forecast").alias("total")).collect()}
    assert best.keys() == mean.keys()
    for name, r in best.items():
        assert r.mae <= mean[name] + 1e-9
        if r.model == "moving_average":
            assert r.mae == pytest.approx(mean[name]) and r.forecast_total == pytest.approx(total[name])
    assert len({r.model for r in best.values()}) > 1
