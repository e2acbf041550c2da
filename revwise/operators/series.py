"""Daily series: totals per day and country, the total series and gap filling.

Invoice lines are reduced to one row per (day, country) before anything else.
That aggregate is bounded by days x countries whatever the line count, and
Spark computes it with a map-side partial aggregation, so a country holding a
third of all lines costs no more shuffle than any other. The total series
``all`` is a second, tiny aggregation over the per-country rows; both branches
read the same shuffle, which Spark reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwise.functions.columns import (ALL_SERIES, clean_invoice, count_sum, line_date,
                                       money_sum, year_month)


def with_date(lines: DataFrame) -> DataFrame:
    """Lines with their calendar ``date`` from the year, month and day parts.

    Lines that already carry a ``date`` (conformed arrivals) keep it.
    """
    if "date" in lines.columns and "year" not in lines.columns:
        return lines
    return lines.withColumn("date", line_date())


def daily_country_totals(lines: DataFrame) -> DataFrame:
    """Revenue and views per observed day and exact country.

    Columns: date, country, price decimal(28,2), times_viewed bigint.
    """
    return (with_date(lines)
            .groupBy("date", "country")
            .agg(money_sum("price").alias("price"), count_sum("times_viewed").alias("times_viewed")))


def series_daily_totals(daily: DataFrame, date_col: str = "date", country_col: str = "country",
                        revenue_col: str = "price", views_col: str = "times_viewed") -> DataFrame:
    """Per-country daily rows plus the ``all`` series, as (series_id, date, revenue, views).

    ``daily`` holds one row per (date, country); only observed days appear.
    """
    per_country = daily.select(
        F.col(country_col).alias("series_id"), F.col(date_col).alias("date"),
        F.col(revenue_col).cast("decimal(28,2)").alias("revenue"),
        F.col(views_col).cast("bigint").alias("views"))
    total = (per_country.groupBy("date")
             .agg(money_sum("revenue").alias("revenue"), count_sum("views").alias("views"))
             .select(F.lit(ALL_SERIES).alias("series_id"), "date", "revenue", "views"))
    return per_country.unionByName(total)


def line_series_totals(lines: DataFrame) -> DataFrame:
    """(series_id, date, revenue, views) for every country and ``all``, from lines."""
    return series_daily_totals(daily_country_totals(lines))


def calendar_bounds(daily: DataFrame, date_col: str = "date") -> tuple[Column, Column]:
    """First and last day of ``daily`` as lazy scalar subqueries."""
    lo = daily.select(F.min(date_col)).scalar()
    hi = daily.select(F.max(date_col)).scalar()
    return lo, hi


def densify(series_daily: DataFrame, lo: Column, hi: Column,
            measures: dict[str, str] | None = None) -> DataFrame:
    """One row per series and day from ``lo`` to ``hi``; days without rows get 0.

    The calendar is generated per series key by ``sequence`` (no cartesian
    join), then matched to the sparse rows with an equi-join on
    (series_id, date).
    """
    measures = measures or {"revenue": "decimal(28,2)", "views": "bigint"}
    keys = series_daily.select("series_id").distinct()
    grid = keys.select("series_id", F.explode(F.sequence(lo, hi)).alias("date"))
    joined = grid.join(series_daily, ["series_id", "date"], "left")
    return joined.select("series_id", "date",
                         *[F.coalesce(F.col(m), F.lit(0)).cast(t).alias(m) for m, t in measures.items()])


def revenue_after(dense: DataFrame, days: int = 30) -> DataFrame:
    """(series_id, date, actual): revenue of the ``days`` days after each day, where the calendar holds them all."""
    following = Window.partitionBy("series_id").orderBy("date").rowsBetween(1, days)
    sums = dense.select("series_id", "date", F.sum("revenue").over(following).cast("double").alias("actual"),
                        F.count(F.lit(1)).over(following).alias("n"))
    return sums.where(F.col("n") == days).drop("n")


def dense_daily_series(lines: DataFrame) -> DataFrame:
    """Gap-free daily revenue and views of every country and ``all`` on one calendar."""
    sparse = line_series_totals(lines)
    lo, hi = calendar_bounds(sparse)
    return densify(sparse, lo, hi)


def daily_activity(lines: DataFrame, period: str = "date") -> DataFrame:
    """Purchases, distinct invoices and streams, views and revenue per series and day.

    The lines are read once: each gives a row for its invoice and one for its
    stream, and these are summed per (country, period, value) with map-side
    partial aggregation, on keys that spread a hot country over many
    partitions. The much smaller sums then count twice, for their country and
    for ``all``, where equal values of different countries meet again before
    they are counted.

    ``period`` is ``date`` for daily rows or ``year_month`` for monthly rows.
    """
    base = with_date(lines)
    if period == "year_month":
        base = base.withColumn("year_month", year_month("date"))
    values = F.array(F.struct(F.lit("invoice").alias("kind"), clean_invoice().cast("string").alias("value")),
                     F.struct(F.lit("stream").alias("kind"), F.col("stream_id").alias("value")))
    keys = ["series_id", period, "kind", "value"]
    sums = (base.select(F.col("country").alias("series_id"), period, F.explode(values).alias("item"), "times_viewed", "price")
            .select("series_id", period, "item.*", "times_viewed", "price")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("purchases"), count_sum("times_viewed").alias("total_views"),
                                money_sum("price").alias("revenue")))
    both = sums.withColumn("series_id", F.explode(F.array("series_id", F.lit(ALL_SERIES))))
    both = both.groupBy(*keys).agg(F.sum("purchases").alias("purchases"), count_sum("total_views").alias("total_views"),
                                   money_sum("revenue").alias("revenue"))
    # Every line has one stream row, so these alone add up to the totals.
    own = [F.when(F.col("kind") == "stream", F.col(c)).alias(c) for c in ("purchases", "total_views", "revenue")]
    out = (both.select(*keys, *own).groupBy("series_id", period)
           .agg(F.sum("purchases").alias("purchases"), count_sum("total_views").alias("total_views"),
                money_sum("revenue").alias("revenue"),
                F.count(F.when(F.col("kind") == "invoice", F.col("value"))).alias("unique_invoices"),
                F.count(F.when(F.col("kind") == "stream", F.col("value"))).alias("unique_streams")))
    counts = ["unique_invoices", "unique_streams"]
    if period == "date":
        return out.select("series_id", "date", F.col("purchases").cast("bigint").alias("purchases"), *counts,
                          "total_views", year_month("date").alias("year_month"), "revenue")
    return out.select("series_id", "year_month", F.col("purchases").cast("bigint").alias("purchases"), *counts,
                      "total_views", "revenue")


def series_domain(daily: DataFrame) -> DataFrame:
    """Distinct countries of a daily store with the store-wide date range."""
    lo, hi = calendar_bounds(daily)
    return (daily.select("country").distinct()
            .select("country", lo.alias("first_date"), hi.alias("last_date"))
            .withColumn("n_days", (F.datediff("last_date", "first_date") + 1).cast("int")))
