"""Plan checks: the SQL-shaped jobs stay in the JVM and never window over lines unpartitioned."""

from __future__ import annotations

import pytest

from revwise.plans import features, forecasting, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas")

JVM_ONLY = [forecasting.forecast_moving_average, forecasting.answer_requests_moving_average,
            forecasting.backtest_moving_average, forecasting.request_histories,
            reports.daily_activity, reports.views_by_stream, features.feature_matrix]


def _plan(df) -> str:
    """The final adaptive plan, after running the query on the small tables."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_runs_in_whole_stage_codegen(spark, sf_small):
    plan = _plan(forecasting.forecast_moving_average(spark, sf_small))
    assert "isFinalPlan=true" in plan and ("WholeStageCodegen" in plan or "*(" in plan), plan


def test_line_scans_prune_columns(spark, sf_small):
    plan = _plan(reports.totals_by_country(spark, sf_small))
    assert "ReadSchema: struct<country:string,price:decimal(18,2),times_viewed:bigint>" in plan


def test_windows_over_lines_are_partitioned(spark, sf_small):
    for job in (features.feature_matrix, reports.daily_activity, forecasting.backtest_moving_average):
        plan = _plan(job(spark, sf_small))
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line
                assert "windowspecdefinition(series_id" in line or "windowspecdefinition(_pid" in line, line
