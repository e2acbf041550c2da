"""Building blocks shared by the query plans: the series every forecast uses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwise.functions.columns import ALL_SERIES, count_sum, money_sum
from revwise.operators import series as S
from revwise.session import materialize
from revwise.sources import tables


@dataclass
class Series:
    """Sparse daily totals of every country and ``all`` with their shared calendar."""

    lines: DataFrame
    daily: DataFrame
    lo: Column
    hi: Column
    known: DataFrame | None = None

    def dense(self) -> DataFrame:
        return S.densify(self.daily, self.lo, self.hi)

    def countries(self) -> DataFrame:
        """Distinct known countries, from a written table when there is one."""
        if self.known is not None:
            return self.known
        return self.lines.select("country").distinct()


def series_of(lines: DataFrame) -> Series:
    """Daily totals of every series, computed in one scan of the lines and checkpointed.

    The aggregate is bounded by days x countries, while the jobs that use it
    consult it several times (keys, calendar bounds, windows, origins). A
    reliable checkpoint in the shared checkpoint folder lets every later
    branch read that small table instead of rescanning the lines, and cuts
    the lineage so a lost executor does not recompute the scan.
    """
    return series_of_totals(lines, S.daily_country_totals(lines))


def series_of_totals(lines: DataFrame, totals: DataFrame) -> Series:
    """The series of daily country totals that were made from ``lines``."""
    daily = materialize(S.series_daily_totals(totals))
    lo, hi = S.calendar_bounds(daily)
    known = daily.where(F.col("series_id") != ALL_SERIES).select(F.col("series_id").alias("country")).distinct()
    return Series(lines, daily, lo, hi, known=known)


def refreshed_series(history: DataFrame, batch: DataFrame) -> tuple[Series, Column]:
    """The series of invoice lines and a newly arrived batch together, and the last day of the former."""
    before = materialize(S.daily_country_totals(history))
    both = before.unionByName(S.daily_country_totals(batch)).groupBy("date", "country").agg(
        money_sum("price").alias("price"), count_sum("times_viewed").alias("times_viewed"))
    columns = ["country", "date"]
    lines = S.with_date(history).select(columns).unionByName(batch.select(columns))
    return series_of_totals(lines, both), before.select(F.max("date")).scalar()


def load_series(spark: SparkSession, sf_dir: str) -> Series:
    return series_of(tables.invoice_lines(spark, sf_dir))


def materialized_series(spark: SparkSession, lines: DataFrame, path: str) -> Series:
    """Write the daily series and known countries once; return a Series over the tables.

    Jobs that consult the history many times (each micro-batch of a stream)
    then read two small tables instead of recomputing from the lines.
    """
    s = series_of(lines)
    s.daily.write.parquet(f"{path}/daily")
    s.countries().write.parquet(f"{path}/countries")
    daily = spark.read.parquet(f"{path}/daily")
    lo, hi = S.calendar_bounds(daily)
    return Series(lines, daily, lo, hi, known=spark.read.parquet(f"{path}/countries"))


# DuckDB SQL fragments shared by the jobs' SQL statements: dated lines,
# sparse daily series with ``all`` and the calendar bounds.
LINES_CTE = """
lines AS (
  SELECT make_date(year, month, day) AS date, country, price, times_viewed, invoice, stream_id
  FROM invoice_lines
),
daily AS (
  SELECT country AS series_id, date, coalesce(sum(price), 0) AS revenue,
         coalesce(sum(times_viewed), 0) AS views
  FROM lines GROUP BY country, date
  UNION ALL
  SELECT 'all' AS series_id, date, coalesce(sum(price), 0), coalesce(sum(times_viewed), 0)
  FROM lines GROUP BY date
),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM lines),
keys AS (SELECT DISTINCT series_id FROM daily),
dense AS (
  SELECT k.series_id, c.date,
         CAST(coalesce(d.revenue, 0) AS DECIMAL(28,2)) AS revenue,
         CAST(coalesce(d.views, 0) AS BIGINT) AS views
  FROM keys k
  CROSS JOIN (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
              FROM bounds) c
  LEFT JOIN daily d ON d.series_id = k.series_id AND d.date = c.date
)"""


def ma_recursion_cte(origins: str) -> str:
    """SQL of the recursive five-value mean from an ``origins(series_id, as_of)`` CTE."""
    return f"""
win AS (
  SELECT o.series_id, o.as_of,
    CAST(coalesce(max(CASE WHEN d.date = o.as_of - 4 THEN d.revenue END), 0) AS DOUBLE) AS v1,
    CAST(coalesce(max(CASE WHEN d.date = o.as_of - 3 THEN d.revenue END), 0) AS DOUBLE) AS v2,
    CAST(coalesce(max(CASE WHEN d.date = o.as_of - 2 THEN d.revenue END), 0) AS DOUBLE) AS v3,
    CAST(coalesce(max(CASE WHEN d.date = o.as_of - 1 THEN d.revenue END), 0) AS DOUBLE) AS v4,
    CAST(coalesce(max(CASE WHEN d.date = o.as_of THEN d.revenue END), 0) AS DOUBLE) AS v5
  FROM (SELECT DISTINCT series_id, as_of FROM {origins}) o
  LEFT JOIN daily d ON d.series_id = o.series_id AND d.date BETWEEN o.as_of - 4 AND o.as_of
  GROUP BY o.series_id, o.as_of
),
rec AS (
  SELECT series_id, as_of, 0 AS step, v1, v2, v3, v4, v5, CAST(NULL AS DOUBLE) AS f FROM win
  UNION ALL
  SELECT series_id, as_of, step + 1, v2, v3, v4, v5, (v1 + v2 + v3 + v4 + v5) / 5,
         (v1 + v2 + v3 + v4 + v5) / 5
  FROM rec WHERE step < 30
),
ma AS (SELECT series_id, as_of, sum(f) AS forecast_total FROM rec WHERE step > 0
       GROUP BY series_id, as_of)"""


# Request resolution in DuckDB, mirroring the validation rules.
REQUESTS_CTE = """
known AS (SELECT DISTINCT country FROM invoice_lines),
rq AS (
  SELECT q.request_id, q.country, q.req_date, q.year AS y, q.month AS m, q.day AS dd,
         CASE WHEN lower(q.country) IN ('all', 'all countries') THEN 'all' ELSE k.country END AS series,
         q.req_date IS NOT NULL OR (q.year IS NOT NULL AND q.month IS NOT NULL AND q.day IS NOT NULL)
           AS has_date
  FROM forecast_requests q LEFT JOIN known k ON q.country = k.country
),
parts AS (
  SELECT *,
    CASE WHEN req_date IS NOT NULL THEN
           CASE WHEN regexp_full_match(req_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN [split_part(req_date, '-', 1), split_part(req_date, '-', 2),
                      split_part(req_date, '-', 3)] END
         WHEN y IS NOT NULL AND m IS NOT NULL AND dd IS NOT NULL THEN
           CASE WHEN regexp_full_match(y, '[0-9]+') AND regexp_full_match(m, '[0-9]+')
                     AND regexp_full_match(dd, '[0-9]+') THEN [y, m, dd] END
    END AS p
  FROM rq
),
ints AS (
  SELECT *, TRY_CAST(p[1] AS INTEGER) AS yi, TRY_CAST(p[2] AS INTEGER) AS mi,
         TRY_CAST(p[3] AS INTEGER) AS di FROM parts
),
dated AS (
  SELECT *,
    CASE WHEN yi BETWEEN 1 AND 9999 AND mi BETWEEN 1 AND 12 AND di >= 1
          AND di <= day(last_day(make_date(yi, mi, 1))) THEN make_date(yi, mi, di) END AS d
  FROM ints
),
resolved AS (
  SELECT request_id, country,
    CASE WHEN country IS NULL THEN 'missing_country'
         WHEN series IS NULL THEN 'unknown_country'
         WHEN has_date AND d IS NULL THEN 'bad_date'
         WHEN has_date AND (d < (SELECT lo FROM bounds) OR d > (SELECT hi FROM bounds))
           THEN 'out_of_range'
         ELSE 'ok' END AS status,
    series, CASE WHEN has_date THEN d ELSE (SELECT hi FROM bounds) END AS req_as_of
  FROM dated
),
requests AS (
  SELECT request_id, country, status,
         CASE WHEN status = 'ok' THEN series END AS series_id,
         CASE WHEN status = 'ok' THEN req_as_of END AS as_of
  FROM resolved
)"""
