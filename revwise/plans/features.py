"""Guidance jobs: the series collection, window features, lag rows and request lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.functions.columns import ALL_SERIES, country_slug
from revwise.operators import features as FT
from revwise.operators import series as S
from revwise.operators.requests import OK
from revwise.plans.common import LINES_CTE, REQUESTS_CTE, load_series
from revwise.plans.forecasting import resolved_requests
from revwise.plans.reports import ACTIVITY_CTE
from revwise.session import materialize, work_dir
from revwise.sources import store as ST
from revwise.sources import tables

COLLECTION_SCHEMA = ("series_id string, date date, purchases bigint, unique_invoices bigint, "
                     "unique_streams bigint, total_views bigint, year_month string, revenue decimal(28,2)")
COLLECTION_COLUMNS = ("series_id", "date", "purchases", "unique_invoices", "unique_streams",
                      "total_views", "year_month", "revenue")


def stored_collection(spark: SparkSession, lines: DataFrame, path: str, rebuild: bool = False) -> DataFrame:
    """The guidance collection at ``path``, built and written first when needed."""
    folder = ST.series_collection(spark, path, lambda: FT.series_collection(lines), rebuild=rebuild)
    return spark.read.schema(COLLECTION_SCHEMA).parquet(folder).select(*COLLECTION_COLUMNS)


def _collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return FT.series_collection(tables.invoice_lines(spark, sf_dir))


def series_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The total plus the ten top earners on month-aligned calendars, stored by series."""
    path = f"{work_dir(spark, 'series_collection')}/collection"
    return stored_collection(spark, tables.invoice_lines(spark, sf_dir), path)


COLLECTION_CTE = f"""{ACTIVITY_CTE},
act AS (
  SELECT series_id, date, count(*) AS purchases, count(DISTINCT ci) AS unique_invoices,
         count(DISTINCT stream_id) AS unique_streams, coalesce(sum(times_viewed), 0) AS total_views,
         coalesce(sum(price), 0) AS revenue
  FROM al GROUP BY series_id, date
),
top AS (
  SELECT country FROM invoice_lines GROUP BY country
  ORDER BY coalesce(sum(price), 0) DESC, country LIMIT 10
),
ids AS (
  SELECT country, regexp_replace(lower(country), '\\s+', '_', 'g') AS sid FROM top
  UNION ALL SELECT 'all', 'all'
),
picked AS (
  SELECT i.sid AS series_id, a.date, a.purchases, a.unique_invoices, a.unique_streams,
         a.total_views, a.revenue
  FROM act a JOIN ids i ON a.series_id = i.country
),
spans AS (
  SELECT series_id, CAST(date_trunc('month', min(date)) AS DATE) AS lo,
         CAST(date_trunc('month', max(date)) AS DATE) - 1 AS hi
  FROM picked GROUP BY series_id
),
grid AS (
  SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans WHERE hi >= lo
),
coll AS (
  SELECT g.series_id, g.date, CAST(coalesce(p.purchases, 0) AS BIGINT) AS purchases,
         CAST(coalesce(p.unique_invoices, 0) AS BIGINT) AS unique_invoices,
         CAST(coalesce(p.unique_streams, 0) AS BIGINT) AS unique_streams,
         CAST(coalesce(p.total_views, 0) AS BIGINT) AS total_views,
         strftime(g.date, '%Y-%m') AS year_month,
         CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue
  FROM grid g LEFT JOIN picked p ON p.series_id = g.series_id AND p.date = g.date
)"""

SERIES_COLLECTION_SQL = f"""
WITH {COLLECTION_CTE}
SELECT * FROM coll
"""

FEATURES_CTE = f"""{COLLECTION_CTE},
n AS (SELECT *, date - DATE '1970-01-01' AS dn FROM coll),
feat AS (
  SELECT series_id, date,
    coalesce(CAST(sum(revenue) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS DOUBLE), 0) AS previous_7,
    coalesce(CAST(sum(revenue) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING) AS DOUBLE), 0) AS previous_14,
    coalesce(CAST(sum(revenue) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS DOUBLE), 0) AS previous_28,
    coalesce(CAST(sum(revenue) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 70 PRECEDING AND 1 PRECEDING) AS DOUBLE), 0) AS previous_70,
    coalesce(CAST(sum(revenue) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 365 PRECEDING AND 336 PRECEDING) AS DOUBLE), 0) AS previous_year,
    coalesce(avg(CAST(unique_invoices AS DOUBLE)) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS recent_invoices,
    coalesce(avg(CAST(total_views AS DOUBLE)) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS recent_views,
    coalesce(CAST(sum(revenue) OVER (PARTITION BY series_id ORDER BY dn RANGE BETWEEN CURRENT ROW AND 29 FOLLOWING) AS DOUBLE), 0) AS y
  FROM n
),
scoring AS (
  SELECT * FROM feat
  WHERE previous_7 + previous_14 + previous_28 + previous_70 + previous_year + recent_invoices + recent_views > 0
),
training AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS r FROM scoring)
  WHERE r > 30
)"""


def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training features and 30-day targets of every guidance series day."""
    return FT.feature_matrix(_collection(spark, sf_dir))


FEATURE_MATRIX_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM training
"""


def scoring_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same features for prediction, the last 30 days kept."""
    return FT.scoring_features(_collection(spark, sf_dir))


SCORING_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM scoring
"""


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training features centred and scaled per series."""
    return FT.standardize(feature_matrix(spark, sf_dir))


STANDARDIZE_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT series_id, date,
  {", ".join(f"CASE WHEN stddev_pop({c}) OVER s = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER s) / stddev_pop({c}) OVER s END AS {c}" for c in FT.FEATURES)},
  y
FROM training WINDOW s AS (PARTITION BY series_id)
"""


def sample_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A fixed-size seeded sample of 30% of each series' training rows."""
    return FT.sample_rows(feature_matrix(spark, sf_dir), 0.3, seed=0)


def split_feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each series' training rows split, a quarter rounded up for testing, seed 42."""
    return FT.split_rows(feature_matrix(spark, sf_dir), 0.25, seed=42)


def lag_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five-lag rows of every dense series, plus one scoring row per series."""
    s = load_series(spark, sf_dir)
    return FT.lag_matrix(s.dense(), s.hi)


LAG_MATRIX_SQL = f"""
WITH {LINES_CTE},
rows AS (
  SELECT series_id, date, CAST(revenue AS DOUBLE) AS v FROM dense
  UNION ALL SELECT series_id, CAST((SELECT hi FROM bounds) + 1 AS DATE), NULL FROM keys
),
l AS (
  SELECT series_id, date, v,
    [lag(v, 5) OVER w, lag(v, 4) OVER w, lag(v, 3) OVER w, lag(v, 2) OVER w, lag(v, 1) OVER w] AS lags,
    row_number() OVER w AS r
  FROM rows WINDOW w AS (PARTITION BY series_id ORDER BY date)
)
SELECT series_id, date, lags, v AS target FROM l WHERE r > 5
"""


def request_feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The scoring feature row of each request's guidance series and as-of date."""
    return activity_feature_rows(spark, sf_dir, materialize(S.daily_activity(tables.invoice_lines(spark, sf_dir))))


def activity_feature_rows(spark: SparkSession, sf_dir: str, activity: DataFrame) -> DataFrame:
    """``request_feature_rows`` from the daily activity of the invoice lines, a written table."""
    s = load_series(spark, sf_dir)
    req = resolved_requests(spark, sf_dir, s)
    sid = F.when(F.col("series_id") == ALL_SERIES, F.lit(ALL_SERIES)).otherwise(country_slug("series_id"))
    req = req.select("request_id", "series_id", "as_of", "status")
    scoring = FT.scoring_features(FT.activity_collection(activity, slugs=False)).drop("y")
    found = scoring.withColumnRenamed("date", "as_of").withColumn("_hit", F.lit(True))
    out = req.join(found, ["series_id", "as_of"], "left")
    hit = (F.col("status") == OK) & F.col("_hit").isNotNull()
    return out.select("request_id", sid.alias("series_id"), "as_of", hit.alias("found"),
                      *[F.when(hit, F.col(c)).alias(c) for c in FT.FEATURES])


REQUEST_FEATURE_ROWS_SQL = f"""
WITH {LINES_CTE}, {REQUESTS_CTE}, {FEATURES_CTE},
rq2 AS (
  SELECT request_id, status, as_of, series_id IN (SELECT country FROM ids) AS known,
         CASE WHEN series_id = 'all' THEN 'all' ELSE regexp_replace(lower(series_id), '\\s+', '_', 'g') END AS series_id
  FROM requests
)
SELECT r.request_id, r.series_id, r.as_of, (r.status = 'ok' AND f.series_id IS NOT NULL) AS found,
  {", ".join(f"CASE WHEN r.status = 'ok' AND f.series_id IS NOT NULL THEN f.{c} END AS {c}" for c in FT.FEATURES)}
FROM rq2 r LEFT JOIN scoring f ON r.known AND f.series_id = r.series_id AND f.date = r.as_of
"""
