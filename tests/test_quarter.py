"""Forecasts of three periods from models of their own."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revwise.plans import quarter
from revwise.plans.common import series_of

START = dt.date(2023, 1, 1)


def _forecasts(spark, root, **revenue):
    rows = [(name, START + dt.timedelta(days=i), Decimal(v), 1) for name, values in revenue.items() for i, v in enumerate(values) if v is not None]
    series = series_of(spark.createDataFrame(rows, "country string, date date, price decimal(18,2), times_viewed long"))
    return {(r.series_id, r.as_of, r.period): r for r in quarter.quarter_forecasts(spark, series, root).collect()}


def test_constant_revenue_stays_constant(spark, scratch):
    got = _forecasts(spark, scratch, Norway=[12] * 200)
    last = START + dt.timedelta(days=199)
    assert len(got) == 2 * 2 * 3
    for (_, as_of, period), r in got.items():
        # Ninety days before the last there are 110 days, enough for each period.
        assert r.forecast == pytest.approx(360, rel=1e-3)
        assert r.actual == (None if as_of == last else 360)
        assert (r.first_day - as_of).days == 30 * period - 29 and (r.last_day - r.first_day).days == 29


def test_later_data_changes_no_forecast(spark, scratch):
    base = [10 + i % 9 + i // 20 for i in range(260)]
    before = _forecasts(spark, f"{scratch}/a", Norway=base, Chile=[5] * 260)
    after = _forecasts(spark, f"{scratch}/b", Norway=base[:170] + [900] * 90, Chile=[5] * 260, Kenya=[None] * 200 + [50] * 60)
    origin = START + dt.timedelta(days=169)
    for name in ("Norway", "Chile"):
        for period in quarter.PERIODS:
            assert before[name, origin, period].forecast == pytest.approx(after[name, origin, period].forecast)
    assert before["Norway", origin, 1].actual != after["Norway", origin, 1].actual


def test_nothing_to_train_on_gives_null(spark, scratch):
    got = _forecasts(spark, scratch, Norway=[3] * 40)
    assert {(r.period, r.forecast is None) for r in got.values()} == {(1, False), (2, True), (3, True)}
