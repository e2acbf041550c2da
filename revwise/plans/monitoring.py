"""Watching forecasts and data after a model is in use.

New data is compared with the history before a model learns from it, logged forecasts
are held against the revenue that followed, and newly arrived months are replayed with
the models that would have been in use on each of their days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.functions.columns import ALL_SERIES, ALL_SPELLINGS, year_month
from revwise.operators import series as S
from revwise.operators.drift import distribution_distance
from revwise.plans import models as M
from revwise.plans.common import LINES_CTE, Series, load_series, refreshed_series
from revwise.plans.ingest import INGESTED_CTE, PARSE_PREDICT_LOG_SQL, ingest_files
from revwise.session import work_dir
from revwise.sources import logs as L
from revwise.sources import models as MS
from revwise.sources import tables

MEASURES = ("price", "times_viewed")


def line_drift(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Distance between the history's and the batch's prices and views of single lines.

    One row per series (each country of either side, and ``all``) and measure.
    """
    def values(lines: DataFrame, new: int) -> DataFrame:
        measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(20,2)").alias("value")) for m in MEASURES))
        return lines.select(F.col("country").alias("series_id"), F.inline(measures), F.lit(1 - new).alias("n_history"), F.lit(new).alias("n_batch"))

    keys = ["series_id", "measure", "value"]
    sums = [F.sum(n).alias(n) for n in ("n_history", "n_batch")]
    # Lines shrink to counts of equal values first; only these count twice, for their country and for all.
    counts = values(history, 0).unionByName(values(batch, 1)).groupBy(*keys).agg(*sums)
    both = counts.withColumn("series_id", F.explode(F.array("series_id", F.lit(ALL_SERIES)))).where("series_id IS NOT NULL")
    return distribution_distance(both.groupBy(*keys).agg(*sums), ["series_id", "measure"])


def batch_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How differently prices and views are distributed in the arrived files and in all invoice lines."""
    batch = ingest_files(tables.invoice_records(spark, sf_dir), work_dir(spark, "batch_drift"))
    return line_drift(tables.invoice_lines(spark, sf_dir), batch)


BATCH_DRIFT_SQL = f"""
WITH {INGESTED_CTE},
lines AS (
  SELECT country, price, times_viewed, 1 AS h, 0 AS b FROM invoice_lines
  UNION ALL SELECT country, price, times_viewed, 0, 1 FROM ingested
),
measured AS (
  SELECT s.series_id, m.measure, CAST(CASE m.measure WHEN 'price' THEN price ELSE times_viewed END AS DOUBLE) AS v, h, b
  FROM lines, LATERAL (SELECT unnest([country, 'all']) AS series_id) s, (VALUES ('price'), ('times_viewed')) m(measure)
  WHERE s.series_id IS NOT NULL
),
sums AS (
  SELECT series_id, measure, coalesce(sum(h) FILTER (v IS NOT NULL), 0) AS nh, coalesce(sum(b) FILTER (v IS NOT NULL), 0) AS nb,
         avg(v) FILTER (h = 1) AS mh, avg(v) FILTER (b = 1) AS mb
  FROM measured GROUP BY series_id, measure
),
steps AS (
  SELECT series_id, measure, sum(sum(h)) OVER w AS ch, sum(sum(b)) OVER w AS cb
  FROM measured WHERE v IS NOT NULL GROUP BY series_id, measure, v
  WINDOW w AS (PARTITION BY series_id, measure ORDER BY v)
)
SELECT s.series_id, s.measure, CAST(any_value(nh) AS BIGINT) AS n_history, CAST(any_value(nb) AS BIGINT) AS n_batch,
       any_value(mh) AS mean_history, any_value(mb) AS mean_batch,
       CASE WHEN any_value(nh) > 0 AND any_value(nb) > 0 THEN max(abs(ch / nh - cb / nb)) END AS distance
FROM sums s LEFT JOIN steps USING (series_id, measure) GROUP BY s.series_id, s.measure
"""


def scored_predictions(predictions: DataFrame, series: Series) -> DataFrame:
    """Logged predictions with the revenue of the 30 days after their entry_date as ``actual``.

    ``predictions`` has country, entry_date, forecast and any other columns. Those whose
    country is unknown or whose 30 days are not all in the calendar are left out.
    """
    is_all = F.lower(F.col("country")).isin(*ALL_SPELLINGS)
    named = predictions.withColumn("series_id", F.when(is_all, F.lit(ALL_SERIES)).otherwise(F.col("country")))
    actuals = S.revenue_after(series.dense()).withColumnRenamed("date", "entry_date")
    return named.join(actuals, ["series_id", "entry_date"])


def monitor_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast errors per series, model version and month of the logged predictions' dates."""
    parsed, _ = L.parse_predict_log(tables.log_lines(spark, sf_dir))
    target = f"{work_dir(spark, 'monitor_predictions')}/scored"
    scored = scored_predictions(parsed.where("NOT is_test"), load_series(spark, sf_dir))
    scored.write.parquet(target)
    return (spark.read.parquet(target).groupBy("series_id", "model_version", year_month("entry_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("n_scored"), F.avg("forecast").alias("mean_forecast"), F.avg("actual").alias("mean_actual"),
                 F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae")))


MONITOR_PREDICTIONS_SQL = f"""
WITH {LINES_CTE},
logged AS ({PARSE_PREDICT_LOG_SQL}),
scored AS (
  SELECT k.series_id, p.model_version, strftime(p.entry_date, '%Y-%m') AS year_month, p.forecast,
         CAST((SELECT sum(revenue) FROM dense d WHERE d.series_id = k.series_id
               AND d.date BETWEEN p.entry_date + 1 AND p.entry_date + 30) AS DOUBLE) AS actual
  FROM logged p JOIN keys k ON k.series_id = CASE WHEN lower(p.country) IN ('all', 'all countries') THEN 'all' ELSE p.country END
  WHERE NOT p.is_test AND p.entry_date >= (SELECT lo FROM bounds) AND p.entry_date + 30 <= (SELECT hi FROM bounds)
)
SELECT series_id, model_version, year_month, count(*) AS n_scored, avg(forecast) AS mean_forecast,
       avg(actual) AS mean_actual, avg(abs(forecast - actual)) AS mae
FROM scored GROUP BY series_id, model_version, year_month
"""


def replay(spark: SparkSession, series: Series, first: Column, root: str, every_days: int = 7) -> DataFrame:
    """Forecast from every day since ``first`` with the model that was the newest on it.

    Models are trained and saved per series on ``first`` and every ``every_days`` days after it.
    All days and series are one plan: each origin finds its model by date. Returns
    series_id, as_of, model_date, forecast, actual and abs_error, null where there is no
    model, or the 30 days after as_of are not over.
    """
    def days(step: int) -> DataFrame:
        dates = F.sequence(first, series.hi, F.expr(f"INTERVAL {step} DAYS"))
        return series.daily.select("series_id").distinct().select("series_id", F.explode(dates).alias("as_of"))

    M.train_boosted(spark, series, days(every_days), root)
    saved = MS.load_model_rows(spark, f"{root}/models", "boosted", M.BOOSTED_VERSION)
    origins = days(1)
    forecasts = M.saved_model_forecasts(origins, series, saved).withColumnRenamed("forecast_total", "forecast")
    actuals = S.revenue_after(series.dense()).withColumnRenamed("date", "as_of")
    return (origins.join(forecasts, ["series_id", "as_of"], "left").join(actuals, ["series_id", "as_of"], "left")
            .select("series_id", "as_of", "model_date", "forecast", "actual", F.abs(F.col("forecast") - F.col("actual")).alias("abs_error")))


def replay_new_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The arrived months replayed day by day, from the last day of the invoice lines, with weekly saved models."""
    root = work_dir(spark, "replay_new_data")
    batch = ingest_files(tables.invoice_records(spark, sf_dir), f"{root}/batch")
    series, last = refreshed_series(tables.invoice_lines(spark, sf_dir), batch)
    return replay(spark, series, last, root)
