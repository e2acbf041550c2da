"""Drift of new data, logged forecasts against revenue, and the replay of new months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from revwise.operators import drift
from revwise.plans import monitoring as P
from revwise.plans.common import series_of

CASES = [(P.batch_drift, P.BATCH_DRIFT_SQL, ["series_id", "measure"]),
         (P.monitor_predictions, P.MONITOR_PREDICTIONS_SQL, ["series_id", "model_version", "year_month"])]


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql, key):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), duck(folder), sql, key)


def _counts(spark, history, batch):
    rows = [("s", Decimal(v), int(h), 1 - int(h)) for values, h in ((history, True), (batch, False)) for v in values]
    return spark.createDataFrame([*rows, ("none", None, 1, 1)], "series_id string, value decimal(20,2), n_history int, n_batch int")


@pytest.mark.parametrize("size", [1, 7, 4096])
def test_distance_does_not_depend_on_ranges(spark, monkeypatch, size):
    monkeypatch.setattr(drift, "RANGE_SIZE", size)
    rng = np.random.default_rng(3)
    history, batch = (rng.normal(mean, 0.5, 200).round(2) for mean in (0, 0.2))
    history, batch = ([f"{v:.2f}" for v in side] for side in (history, batch))
    got = {r.series_id: r for r in drift.distribution_distance(_counts(spark, history, batch), ["series_id"]).collect()}
    values = np.array(sorted({*map(float, history), *map(float, batch)}))
    shares = [np.searchsorted(np.sort(np.array(side, float)), values, side="right") / 200 for side in (history, batch)]
    assert got["s"].distance == pytest.approx(np.abs(shares[0] - shares[1]).max())
    assert (got["none"].n_history, got["none"].mean_batch, got["none"].distance) == (0, None, None)


def test_distance_laws(spark):
    def distance(history, batch):
        return drift.distribution_distance(_counts(spark, history, batch), ["series_id"]).where("series_id = 's'").first()

    assert distance(["1", "2", "2"], ["2", "1", "2"]).distance == 0
    apart = distance(["-5", "1"], ["70.5", "99999"])
    assert apart.distance == 1 and (apart.mean_history, apart.mean_batch) == (-2.0, 50034.75)
    assert distance(["1", "3"], ["2"]).distance == distance(["2"], ["1", "3"]).distance
    assert distance(["1"], []).distance is None


def _lines(spark, revenue):
    start = dt.date(2023, 1, 1)
    rows = [("Norway", start + dt.timedelta(days=i), Decimal(v), 1) for i, v in enumerate(revenue)]
    return spark.createDataFrame(rows, "country string, date date, price decimal(18,2), times_viewed long")


def test_replay_uses_the_newest_earlier_model(spark, scratch):
    revenue = [10 + i % 7 for i in range(130)]
    first = dt.date(2023, 1, 1) + dt.timedelta(days=79)

    def rows(values, name):
        series = series_of(_lines(spark, values))
        return {(r.series_id, r.as_of): r for r in P.replay(spark, series, F.lit(first), f"{scratch}/{name}").collect()}

    got = rows(revenue, "a")
    assert len(got) == 2 * 51
    for (_, as_of), r in got.items():
        assert r.model_date == first + dt.timedelta(days=(as_of - first).days // 7 * 7)
        # Too few rows to split on, so a model predicts the mean of what it saw from the sixth day on.
        seen = revenue[5:(r.model_date - dt.date(2023, 1, 1)).days + 1]
        assert r.forecast == pytest.approx(30 * np.mean(seen))
        after = revenue[(as_of - dt.date(2023, 1, 1)).days + 1:][:30]
        assert r.actual == (sum(after) if len(after) == 30 else None)
        assert r.abs_error == (None if r.actual is None else pytest.approx(abs(r.forecast - r.actual)))
    changed = rows(revenue[:100] + [500] * 30, "b")
    cut = dt.date(2023, 1, 1) + dt.timedelta(days=99)
    assert all(changed[key].forecast == r.forecast for key, r in got.items() if key[1] <= cut)
