"""Moving-average forecasting jobs: last-day forecasts, request answers, backtests.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; jobs that log or store write under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.models import moving_average as MA
from revwise.operators import backtest as B
from revwise.operators.requests import OK, resolve_requests
from revwise.plans.common import LINES_CTE, REQUESTS_CTE, Series, load_series, ma_recursion_cte
from revwise.session import work_dir
from revwise.sources import runlog, tables

MA_MODEL_VERSION = "ma-1.0"


def last_day_origins(series: Series) -> DataFrame:
    return series.daily.select("series_id").distinct().select("series_id", series.hi.alias("as_of"))


def forecast_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily forecasts of every series for the 30 days after the last day."""
    s = load_series(spark, sf_dir)
    return MA.forecast_steps(s.daily, last_day_origins(s))


FORECAST_MOVING_AVERAGE_SQL = f"""
WITH RECURSIVE {LINES_CTE},
origins AS (SELECT series_id, (SELECT hi FROM bounds) AS as_of FROM keys),
{ma_recursion_cte("origins")}
SELECT series_id, as_of, CAST(step AS INTEGER) AS step, CAST(as_of + step AS DATE) AS date,
       f AS forecast
FROM rec WHERE step > 0
"""


def resolved_requests(spark: SparkSession, sf_dir: str, series: Series) -> DataFrame:
    reqs = tables.forecast_requests(spark, sf_dir)
    return resolve_requests(reqs, series.countries(), series.lo, series.hi)


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status, series and as-of date of every forecast request."""
    s = load_series(spark, sf_dir)
    return resolved_requests(spark, sf_dir, s).select("request_id", "series_id", "as_of", "status")


VALIDATE_REQUESTS_SQL = f"""
WITH {LINES_CTE}, {REQUESTS_CTE}
SELECT request_id, series_id, as_of, status FROM requests
"""


def ma_answers(resolved: DataFrame, series: Series) -> DataFrame:
    """Answer resolved requests; equal (series, as_of) pairs are forecast once."""
    ok = resolved.where(F.col("status") == OK)
    totals = MA.forecast_totals(series.daily, ok)
    answers = resolved.join(totals, ["series_id", "as_of"], "left")
    return answers.select(
        "request_id", "status", "series_id", "as_of",
        F.date_add("as_of", 30).alias("period_end"),
        MA.horizon_total(F.col("forecast_total")).alias("forecast_total"), "country")


def answer_requests_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer every request with the moving-average 30-day total and log each answer."""
    s = load_series(spark, sf_dir)
    out_dir = work_dir(spark, "answer_requests_moving_average")
    start = time.perf_counter()
    ma_answers(resolved_requests(spark, sf_dir, s), s).write.parquet(
        f"{out_dir}/answers")
    runtime = time.perf_counter() - start
    answers = spark.read.parquet(f"{out_dir}/answers")
    answered = answers.where(F.col("status") == OK)
    runlog.append_predict_log(answered, f"{out_dir}/logs", forecast=F.col("forecast_total"),
                              country=F.col("series_id"), entry_date=F.col("as_of"),
                              model_version=MA_MODEL_VERSION, runtime=runtime)
    return answers.drop("country")


ANSWER_REQUESTS_MOVING_AVERAGE_SQL = f"""
WITH RECURSIVE {LINES_CTE}, {REQUESTS_CTE},
okr AS (SELECT series_id, as_of FROM requests WHERE status = 'ok'),
{ma_recursion_cte("okr")}
SELECT r.request_id, r.status, r.series_id, r.as_of,
       CAST(r.as_of + 30 AS DATE) AS period_end, CAST(trunc(m.forecast_total) AS BIGINT) AS forecast_total
FROM requests r LEFT JOIN ma m ON m.series_id = r.series_id AND m.as_of = r.as_of
"""


def request_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense daily history of each ok request's series through its as-of date.

    Each request is expanded into its own days and matched to the sparse
    daily totals on (series_id, date), so many requests for one popular
    series spread over the whole cluster instead of one task.
    """
    s = load_series(spark, sf_dir)
    ok = resolved_requests(spark, sf_dir, s).where(F.col("status") == OK)
    days = ok.select("request_id", "series_id", F.explode(F.sequence(s.lo, F.col("as_of"))).alias("date"))
    joined = days.join(s.daily, ["series_id", "date"], "left")
    return joined.select("request_id", "series_id", "date",
                         F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                         F.coalesce("views", F.lit(0)).cast("bigint").alias("views"))


REQUEST_HISTORIES_SQL = f"""
WITH {LINES_CTE}, {REQUESTS_CTE}
SELECT r.request_id, r.series_id, d.date, d.revenue, d.views
FROM requests r JOIN dense d ON d.series_id = r.series_id AND d.date <= r.as_of
WHERE r.status = 'ok'
"""


def _blocks(s: Series) -> DataFrame:
    return B.backtest_blocks(s.dense(), s.hi)


def backtest_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last 120 days of every series in four 30-day blocks, test folds marked."""
    return _blocks(load_series(spark, sf_dir))


BACKTEST_FOLDS_SQL = f"""
WITH {LINES_CTE},
b AS (
  SELECT series_id, CAST(4 - floor(((SELECT hi FROM bounds) - date) / 30) AS INTEGER) AS block,
         revenue
  FROM dense WHERE (SELECT hi FROM bounds) - date < 120
)
SELECT series_id, block,
       CAST((SELECT hi FROM bounds) - 119 + (block - 1) * 30 AS DATE) AS first_day,
       CAST((SELECT hi FROM bounds) - 119 + (block - 1) * 30 + 29 AS DATE) AS last_day,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, block > 1 AS is_test
FROM b GROUP BY series_id, block
"""


def backtest_scored(s: Series) -> DataFrame:
    folds = B.fold_origins(_blocks(s))
    return B.score_folds(folds, MA.forecast_totals(s.daily, folds))


def backtest_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moving-average 30-day totals from three origins per series against actuals."""
    return backtest_scored(load_series(spark, sf_dir))


BACKTEST_MOVING_AVERAGE_SQL = f"""
WITH RECURSIVE {LINES_CTE},
folds AS (
  SELECT series_id, CAST((SELECT hi FROM bounds) - 119 + (block - 1) * 30 AS DATE) AS fold_start,
         CAST((SELECT hi FROM bounds) - 119 + (block - 1) * 30 - 1 AS DATE) AS as_of,
         CAST(sum(revenue) AS DOUBLE) AS actual
  FROM (SELECT series_id, CAST(4 - floor(((SELECT hi FROM bounds) - date) / 30) AS INTEGER) AS block,
               revenue
        FROM dense WHERE (SELECT hi FROM bounds) - date < 90) t
  GROUP BY series_id, block
),
{ma_recursion_cte("folds")}
SELECT f.series_id, f.fold_start, f.as_of, f.actual, m.forecast_total AS forecast,
       abs(m.forecast_total - f.actual) AS abs_error,
       avg(abs(m.forecast_total - f.actual)) OVER (PARTITION BY f.series_id) AS mae
FROM folds f JOIN ma m ON m.series_id = f.series_id AND m.as_of = f.as_of
"""


def backtest_error_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MAE and rounded RMSE of the moving-average backtest per series."""
    return B.error_metrics(backtest_scored(load_series(spark, sf_dir)))


BACKTEST_ERROR_METRICS_SQL = f"""
WITH bt AS ({BACKTEST_MOVING_AVERAGE_SQL})
SELECT series_id, avg(abs_error) AS mae,
       CAST(round_even(sqrt(avg((forecast - actual) * (forecast - actual))), 0) AS BIGINT) AS rmse
FROM bt GROUP BY series_id
"""


def resample_30_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole 30-day buckets of each series' history before the last 90 days."""
    s = load_series(spark, sf_dir)
    return B.thirty_day_buckets(s.dense(), s.hi)


RESAMPLE_30_DAY_SQL = f"""
WITH {LINES_CTE},
h AS (SELECT * FROM dense WHERE date <= (SELECT hi FROM bounds) - 90),
n AS (SELECT count(*) AS len FROM (SELECT DISTINCT date FROM h)),
k AS (SELECT series_id, date, revenue,
             floor((((SELECT hi FROM bounds) - 90) - date) / 30) AS b
      FROM h WHERE (((SELECT hi FROM bounds) - 90) - date) < (SELECT len - len % 30 FROM n))
SELECT series_id, min(date) AS bucket_start, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM k GROUP BY series_id, b
"""


def month_end_origins(series: Series) -> DataFrame:
    """Every month end of the calendar, plus its last day, for every series."""
    months = F.sequence(F.trunc(series.lo, "month"), F.trunc(series.hi, "month"),
                        F.expr("INTERVAL 1 MONTH"))
    keys = series.daily.select("series_id").distinct()
    ends = (keys.select("series_id", F.explode(months).alias("month"))
            .select("series_id", F.last_day("month").alias("as_of"))
            .where(F.col("as_of") <= series.hi))
    return ends.unionByName(last_day_origins(series)).distinct()


def forecast_all_month_ends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moving-average 30-day totals of every series from every month end."""
    s = load_series(spark, sf_dir)
    totals = MA.forecast_totals(s.daily, month_end_origins(s))
    return totals.select("series_id", "as_of", "forecast_total",
                         MA.horizon_total(F.col("forecast_total")).alias("horizon_total"))


FORECAST_ALL_MONTH_ENDS_SQL = f"""
WITH RECURSIVE {LINES_CTE},
origins AS (
  SELECT DISTINCT k.series_id, e.as_of FROM keys k CROSS JOIN (
    SELECT DISTINCT CAST(last_day(date) AS DATE) AS as_of FROM dense
    WHERE last_day(date) <= (SELECT hi FROM bounds)
    UNION SELECT hi FROM bounds) e
),
{ma_recursion_cte("origins")}
SELECT series_id, as_of, forecast_total, CAST(trunc(forecast_total) AS BIGINT) AS horizon_total
FROM ma
"""


def forecast_with_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each series' 30-day moving-average total with its standard error and likely range from past errors."""
    return MA.forecast_range(load_series(spark, sf_dir).dense())


FORECAST_WITH_RANGE_SQL = f"""
WITH RECURSIVE {LINES_CTE},
origins AS (SELECT series_id, date AS as_of FROM dense),
{ma_recursion_cte("origins")},
errors AS (
  SELECT m.series_id, m.as_of, a.actual - m.forecast_total AS e,
         row_number() OVER (PARTITION BY m.series_id ORDER BY a.actual - m.forecast_total) AS place,
         count(*) OVER (PARTITION BY m.series_id) AS n
  FROM ma m JOIN (
    SELECT series_id, date, CAST(sum(revenue) OVER w AS DOUBLE) AS actual, count(*) OVER w AS days FROM dense
    WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)) a
  ON a.series_id = m.series_id AND a.date = m.as_of AND a.days = 30
  WHERE m.as_of >= (SELECT lo FROM bounds) + 4
)
SELECT m.series_id, m.as_of, m.forecast_total, count(e.e) AS n_origins, avg(e.e) AS bias, sqrt(avg(e.e * e.e)) AS standard_error,
       m.forecast_total + min(e.e) FILTER (100 * e.place >= 5 * e.n) AS low,
       m.forecast_total + min(e.e) FILTER (100 * e.place >= 95 * e.n) AS high
FROM ma m LEFT JOIN errors e ON e.series_id = m.series_id
WHERE m.as_of = (SELECT hi FROM bounds) GROUP BY m.series_id, m.as_of, m.forecast_total
"""
