"""Report jobs over invoice lines: rankings, shares, resamples, series and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revwise.functions.columns import (clean_invoice, country_slug, date_label, line_date,
                                       year_month)
from revwise.operators import approx as A
from revwise.operators import reports as R
from revwise.operators import series as S
from revwise.operators.stats import lagged_change_correlation, pooled_ttest
from revwise.plans.common import LINES_CTE, load_series
from revwise.session import materialize
from revwise.sources import tables


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.invoice_lines(spark, sf_dir)


def views_by_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streams ranked by total views."""
    return R.views_by_stream(_lines(spark, sf_dir))


VIEWS_BY_STREAM_SQL = """
SELECT stream_id, CAST(coalesce(sum(times_viewed), 0) AS BIGINT) AS views,
       CAST(row_number() OVER (ORDER BY coalesce(sum(times_viewed), 0) DESC, stream_id) AS INTEGER) AS rank
FROM invoice_lines GROUP BY stream_id
"""


def revenue_by_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streams ranked by total revenue."""
    return R.revenue_by_stream(_lines(spark, sf_dir))


REVENUE_BY_STREAM_SQL = """
SELECT stream_id, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY coalesce(sum(price), 0) DESC, stream_id) AS INTEGER) AS rank
FROM invoice_lines GROUP BY stream_id
"""


def streams_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct streams bought per country, most first."""
    return R.streams_per_country(_lines(spark, sf_dir))


STREAMS_PER_COUNTRY_SQL = """
SELECT country, count(DISTINCT stream_id) AS n_streams,
       CAST(row_number() OVER (ORDER BY count(DISTINCT stream_id) DESC, country) AS INTEGER) AS rank
FROM invoice_lines GROUP BY country
"""


def totals_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and views per exact country, ranked by revenue."""
    return R.totals_by_country(_lines(spark, sf_dir))


TOTALS_CTE = """
totals AS (
  SELECT country, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue,
         CAST(coalesce(sum(times_viewed), 0) AS BIGINT) AS views
  FROM invoice_lines GROUP BY country
)"""

TOTALS_BY_COUNTRY_SQL = f"""
WITH {TOTALS_CTE}
SELECT country, revenue, views,
       CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank
FROM totals
"""


def top_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten countries with the most revenue."""
    return R.top_countries(_lines(spark, sf_dir))


TOP_COUNTRIES_SQL = f"""
WITH {TOTALS_CTE}
SELECT rank, country, revenue FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
  FROM totals) WHERE rank <= 10
"""


def top_bottom_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest and five lowest earning countries."""
    return R.top_bottom_countries(_lines(spark, sf_dir))


TOP_BOTTOM_COUNTRIES_SQL = f"""
WITH {TOTALS_CTE}
SELECT 'top' AS "group", rank, country, revenue FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
  FROM totals) WHERE rank <= 5
UNION ALL
SELECT 'bottom', rank, country, revenue FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue ASC, country) AS INTEGER) AS rank, country, revenue
  FROM totals) WHERE rank <= 5
"""


def focus_vs_rest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The top-earning country against all other countries, with revenue shares."""
    return R.focus_vs_rest(_lines(spark, sf_dir))


FOCUS_VS_REST_SQL = f"""
WITH {TOTALS_CTE},
focus AS (SELECT country FROM totals ORDER BY revenue DESC, country LIMIT 1),
g AS (
  SELECT CASE WHEN country = (SELECT country FROM focus) THEN country ELSE 'other countries' END AS grp,
         revenue, views FROM totals
  UNION ALL SELECT 'other countries', 0, 0 FROM focus
)
SELECT grp AS "group", CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(views) AS BIGINT) AS views,
       CASE WHEN (SELECT sum(revenue) FROM totals) <> 0 THEN
         round_even(CAST(sum(revenue) AS DOUBLE) * 100.0 / CAST((SELECT sum(revenue) FROM totals) AS DOUBLE), 1)
       END AS share_pct
FROM g GROUP BY grp
"""


def monthly_country_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue as a month-end by country matrix, null where a cell has no lines.

    The pivot columns are the distinct countries, a list bounded by the
    number of countries in the world.
    """
    lines = _lines(spark, sf_dir)
    countries = [r.country for r in lines.select("country").distinct().orderBy("country").collect()]
    return R.monthly_country_pivot(lines, countries)


def resample_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and views per calendar month, labelled by month end."""
    return R.resample(_lines(spark, sf_dir), "monthly")


RESAMPLE_MONTHLY_SQL = """
WITH l AS (SELECT CAST(last_day(make_date(year, month, day)) AS DATE) AS p, price, times_viewed
           FROM invoice_lines),
a AS (SELECT p, sum(price) AS revenue, sum(times_viewed) AS views FROM l GROUP BY p),
cal AS (SELECT CAST(last_day(unnest(generate_series(date_trunc('month', min(p)), date_trunc('month', max(p)),
                                                    INTERVAL 1 MONTH))) AS DATE) AS p FROM a)
SELECT cal.p AS month_end, CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(a.views, 0) AS BIGINT) AS views
FROM cal LEFT JOIN a ON a.p = cal.p
"""


def resample_weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and views per Monday-to-Sunday week, labelled by its Sunday."""
    return R.resample(_lines(spark, sf_dir), "weekly")


WEEK_END_SQL = ("CAST(make_date(year, month, day) + CAST((7 - isodow(make_date(year, month, day))) % 7 AS INTEGER)"
                " AS DATE)")

RESAMPLE_WEEKLY_SQL = f"""
WITH l AS (SELECT {WEEK_END_SQL} AS p, price, times_viewed FROM invoice_lines),
a AS (SELECT p, sum(price) AS revenue, sum(times_viewed) AS views FROM l GROUP BY p),
cal AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 7 DAY)) AS DATE) AS p FROM a)
SELECT cal.p AS week_end, CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(a.views, 0) AS BIGINT) AS views
FROM cal LEFT JOIN a ON a.p = cal.p
"""


def resample_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue and views per calendar day, empty days as zero."""
    return R.resample(_lines(spark, sf_dir), "daily")


RESAMPLE_DAILY_SQL = """
WITH l AS (SELECT make_date(year, month, day) AS p, price, times_viewed FROM invoice_lines),
a AS (SELECT p, sum(price) AS revenue, sum(times_viewed) AS views FROM l GROUP BY p),
cal AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS p FROM a)
SELECT cal.p AS date, CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(a.views, 0) AS BIGINT) AS views
FROM cal LEFT JOIN a ON a.p = cal.p
"""


def weekly_country_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly revenue and views of every country on a shared week calendar."""
    return R.weekly_country_revenue(_lines(spark, sf_dir))


WEEKLY_COUNTRY_REVENUE_SQL = f"""
WITH l AS (SELECT country, {WEEK_END_SQL} AS p, price, times_viewed FROM invoice_lines),
a AS (SELECT country, p, sum(price) AS revenue, sum(times_viewed) AS views FROM l GROUP BY country, p),
cal AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 7 DAY)) AS DATE) AS p FROM a),
k AS (SELECT DISTINCT country FROM a)
SELECT k.country, cal.p AS week_end, CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(a.views, 0) AS BIGINT) AS views
FROM k CROSS JOIN cal LEFT JOIN a ON a.country = k.country AND a.p = cal.p
"""


def sort_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All invoice lines numbered by date, for exports that rely on position."""
    return R.lines_by_date(_lines(spark, sf_dir)).select(
        "line_no", "date", "country", "customer_id", "invoice", "price", "stream_id", "times_viewed", "file_name")


def dated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line with its date, text labels, series slug and cleaned invoice."""
    lines = _lines(spark, sf_dir)
    d = line_date()
    return lines.select(d.alias("date"), date_label(d).alias("date_label"),
                        year_month(d).alias("year_month"), "country",
                        country_slug("country").alias("slug"), clean_invoice().alias("clean_invoice"),
                        "stream_id", "price", "times_viewed")


DATED_LINES_SQL = r"""
SELECT make_date(year, month, day) AS date, strftime(make_date(year, month, day), '%Y-%m-%d') AS date_label,
       strftime(make_date(year, month, day), '%Y-%m') AS year_month, country,
       regexp_replace(lower(country), '\s+', '_', 'g') AS slug,
       regexp_replace(invoice, '\D', '', 'g') AS clean_invoice, stream_id, price, times_viewed
FROM invoice_lines
"""


def filter_price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines priced from 0 to 2000, both inclusive."""
    return R.price_within(_lines(spark, sf_dir), 0, 2000)


FILTER_PRICE_OUTLIERS_SQL = """
SELECT country, customer_id, day, invoice, month, price, stream_id, times_viewed, year, file_name
FROM invoice_lines WHERE price BETWEEN 0 AND 2000
"""


def dense_daily_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gap-free daily revenue and views of every country and the total."""
    return load_series(spark, sf_dir).dense()


DENSE_DAILY_SERIES_SQL = f"""
WITH {LINES_CTE}
SELECT series_id, date, revenue, views FROM dense
"""

ACTIVITY_CTE = r"""
al AS (
  SELECT country AS series_id, make_date(year, month, day) AS date,
         regexp_replace(invoice, '\D', '', 'g') AS ci, stream_id, times_viewed, price FROM invoice_lines
  UNION ALL
  SELECT 'all', make_date(year, month, day), regexp_replace(invoice, '\D', '', 'g'), stream_id,
         times_viewed, price FROM invoice_lines
)"""


def daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily purchases, distinct invoices and streams, views and revenue per series."""
    return S.daily_activity(_lines(spark, sf_dir))


DAILY_ACTIVITY_SQL = f"""
WITH {ACTIVITY_CTE}
SELECT series_id, date, count(*) AS purchases, count(DISTINCT ci) AS unique_invoices,
       count(DISTINCT stream_id) AS unique_streams,
       CAST(coalesce(sum(times_viewed), 0) AS BIGINT) AS total_views,
       strftime(date, '%Y-%m') AS year_month, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue
FROM al GROUP BY series_id, date
"""


def monthly_country_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly purchases, distinct invoices and streams, views and revenue per series."""
    return S.daily_activity(_lines(spark, sf_dir), period="year_month")


MONTHLY_COUNTRY_ACTIVITY_SQL = f"""
WITH {ACTIVITY_CTE}
SELECT series_id, strftime(date, '%Y-%m') AS year_month, count(*) AS purchases,
       count(DISTINCT ci) AS unique_invoices, count(DISTINCT stream_id) AS unique_streams,
       CAST(coalesce(sum(times_viewed), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue
FROM al GROUP BY series_id, strftime(date, '%Y-%m')
"""


def two_sample_ttest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pooled t-test of monthly revenue against monthly views."""
    return pooled_ttest(R.resample(_lines(spark, sf_dir), "monthly"), "revenue", "views")



def views_and_later_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether days on which views rise bring more revenue, on that day or up to 30 days later, per series."""
    return lagged_change_correlation(load_series(spark, sf_dir).dense(), "views", "revenue")


VIEWS_AND_LATER_REVENUE_SQL = f"""
WITH {LINES_CTE},
changes AS (
  SELECT series_id, date, CAST(views - lag(views, 7) OVER w AS DOUBLE) AS x, CAST(revenue - lag(revenue, 7) OVER w AS DOUBLE) AS y
  FROM dense WINDOW w AS (PARTITION BY series_id ORDER BY date)
),
pairs AS (
  SELECT k.series_id, l.lag, a.x, b.y FROM keys k CROSS JOIN (SELECT CAST(unnest(range(31)) AS INTEGER) AS lag) l
  LEFT JOIN (changes a JOIN changes b ON a.series_id = b.series_id AND a.x IS NOT NULL AND b.y IS NOT NULL AND b.date BETWEEN a.date AND a.date + 30)
  ON a.series_id = k.series_id AND b.date = a.date + l.lag
)
SELECT series_id, lag, count(x) AS n_days, CASE WHEN max(x) > min(x) AND max(y) > min(y) THEN corr(x, y) END AS correlation,
       CASE WHEN max(x) > min(x) THEN covar_pop(x, y) / var_pop(x) END AS slope
FROM pairs GROUP BY series_id, lag
"""


def net_cancellations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily revenue with every cancellation booked on the day of the sale that it reverses, per series."""
    totals = materialize(R.cancellation_totals(_lines(spark, sf_dir)))
    return S.densify(totals, *S.calendar_bounds(totals), dict.fromkeys(("booked", "kept", "unmatched"), "decimal(28,2)"))


NET_CANCELLATIONS_SQL = f"""
WITH {LINES_CTE},
sales AS (SELECT invoice, min(date) AS sold FROM lines WHERE NOT starts_with(invoice, 'C') GROUP BY invoice),
counted AS (
  SELECT l.country, l.date, l.price, starts_with(l.invoice, 'C') AND s.sold IS NULL AS unmatched,
         CASE WHEN s.sold < l.date THEN s.sold ELSE l.date END AS counts_on
  FROM lines l LEFT JOIN sales s ON starts_with(l.invoice, 'C') AND s.invoice = regexp_replace(l.invoice, '[^0-9]', '', 'g') AND s.invoice <> ''
),
sums AS (
  SELECT country, date, price AS booked, 0 AS kept, CASE WHEN unmatched THEN price ELSE 0 END AS unmatched FROM counted
  UNION ALL SELECT country, counts_on, 0, price, 0 FROM counted
)
SELECT d.series_id, d.date, CAST(coalesce(sum(booked), 0) AS DECIMAL(28,2)) AS booked, CAST(coalesce(sum(kept), 0) AS DECIMAL(28,2)) AS kept,
       CAST(coalesce(sum(unmatched), 0) AS DECIMAL(28,2)) AS unmatched
FROM dense d LEFT JOIN sums s ON s.date = d.date AND d.series_id IN (s.country, 'all') GROUP BY d.series_id, d.date
"""


def approx_streams_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sketched count of distinct streams bought per country."""
    return A.approx_streams_per_country(_lines(spark, sf_dir))


def approx_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily activity per series with sketched distinct invoice and stream counts."""
    return A.approx_daily_activity(_lines(spark, sf_dir))


def approx_top_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty most viewed streams by a distributed top-k."""
    return A.top_streams(_lines(spark, sf_dir), 20)
