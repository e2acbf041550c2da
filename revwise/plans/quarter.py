"""Revenue of the next three 30-day periods, each from a model of its own.

A model for a period looks from any day straight at the revenue of that period, so errors
of nearer periods don't carry over. It is one Spark ML regression for all series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revwise.functions.columns import ALL_SERIES
from revwise.plans.common import Series, load_series
from revwise.session import materialize, work_dir
from revwise.sources import models as MS

DAYS = 30
PERIODS = (1, 2, 3)
# Past days whose mean revenue, times the days of a period, is a feature.
SPANS = (7, 30, 90, 365)
FEATURES = [f"level_{n}" for n in SPANS]


def period_rows(dense: DataFrame) -> DataFrame:
    """Features of every series and day, and the revenue of each period after it, null where the calendar ends before.

    Columns: series_id, date, level_<n> (mean over the latest n days, times the days of a
    period) and period_<k>, the revenue of the k-th 30 days after date.
    """
    own = Window.partitionBy("series_id").orderBy("date")
    revenue = F.col("revenue").cast("double")

    def following(k: int) -> Window:
        return own.rowsBetween(DAYS * (k - 1) + 1, DAYS * k)

    return dense.select("series_id", "date", *((DAYS * F.avg(revenue).over(own.rowsBetween(1 - n, 0))).alias(f"level_{n}") for n in SPANS),
                        *(F.when(F.count(revenue).over(following(k)) == DAYS, F.sum(revenue).over(following(k))).alias(f"period_{k}") for k in PERIODS))


def train_period(rows: DataFrame, as_of: dt.date, period: int, root: str) -> None:
    """Fit and save the model of one origin and period, from periods that end by ``as_of``; nothing if there are none.

    ``rows`` are those of ``period_rows`` with first_day, each series' first day with lines.
    Series that start after ``as_of`` are left out, so later data changes nothing.
    """
    known = rows.where((F.date_add("date", DAYS * period) <= F.lit(as_of)) & (F.col("first_day") <= F.lit(as_of)))
    if known.isEmpty():
        return
    regression = LinearRegression(featuresCol="features", labelCol=f"period_{period}", regParam=0.01)
    path = f"{root}/fitted/{as_of}-{period}"
    Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(known).write().save(path)
    row = rows.sparkSession.createDataFrame([(ALL_SERIES, as_of, path)], "series_id string, as_of date, model string")
    MS.save_model_rows(row, f"{root}/models", "period", f"period-{period}")


def quarter_forecasts(spark: SparkSession, series: Series, root: str) -> DataFrame:
    """Forecasts of three periods from the last day and from 90 days before it, with what was earned there.

    Returns series_id, as_of, period, first_day, last_day, forecast (null where there was
    nothing to train on) and actual (null for periods that are not over). Models are saved
    by as-of date and period, and loaded to forecast.
    """
    first = series.daily.groupBy("series_id").agg(F.min("date").alias("first_day"))
    rows = materialize(period_rows(series.dense()).join(first, "series_id"))
    lo, hi = rows.agg(F.min("date"), F.max("date")).first()
    parts = []
    for as_of in [day for day in (hi, hi - dt.timedelta(days=DAYS * len(PERIODS))) if day >= lo]:
        for period in PERIODS:
            train_period(rows, as_of, period, root)
            origin = rows.where(F.col("date") == F.lit(as_of))
            try:
                saved = MS.load_model_row(spark, f"{root}/models", "period", ALL_SERIES, as_of, f"period-{period}").first()
                scored = PipelineModel.load(saved.model).transform(origin)
            except MS.ModelNotFound:
                scored = origin.withColumn("prediction", F.lit(None).cast("double"))
            parts.append(scored.select("series_id", F.col("date").alias("as_of"), F.lit(period).alias("period"),
                                       F.date_add("date", DAYS * (period - 1) + 1).alias("first_day"), F.date_add("date", DAYS * period).alias("last_day"),
                                       F.col("prediction").alias("forecast"), F.col(f"period_{period}").alias("actual")))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def forecast_next_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every series' revenue in each of the next three 30-day periods, tested on the last three."""
    return quarter_forecasts(spark, load_series(spark, sf_dir), work_dir(spark, "forecast_next_quarter"))
