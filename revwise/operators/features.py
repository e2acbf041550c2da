"""Guidance series and their window features.

The guidance series are the total plus the ten top-earning countries, each on
its own month-aligned calendar. Features are range frames over one window
specification per series (ordered by day number), so Spark evaluates all
of them after a single shuffle and sort; each partition is one series'
calendar, which is bounded by the number of days, not by the line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwise.functions.columns import ALL_SERIES, country_slug, year_month
from revwise.operators import series as S
from revwise.session import materialize

FEATURES = ("previous_7", "previous_14", "previous_28", "previous_70", "previous_year",
            "recent_invoices", "recent_views")
ACTIVITY_COLUMNS = ("purchases", "unique_invoices", "unique_streams", "total_views")


def guidance_series_ids(activity: DataFrame, k: int = 10) -> DataFrame:
    """(country, series_id) of the ``k`` top earners plus ``all``; at most k + 1 rows.

    Country revenue is re-added from the daily activity rows (exact decimal
    sums), so choosing the top earners costs no second pass over the lines.
    """
    totals = (activity.where(F.col("series_id") != ALL_SERIES)
              .groupBy(F.col("series_id").alias("country")).agg(F.sum("revenue").alias("revenue")))
    top = (totals.orderBy(F.desc("revenue"), F.asc("country")).limit(k)
           .select("country", country_slug("country").alias("series_id")))
    total = activity.sparkSession.range(1).select(F.lit(ALL_SERIES).alias("country"),
                                                  F.lit(ALL_SERIES).alias("series_id"))
    return top.unionByName(total)


def series_collection(lines: DataFrame, k: int = 10, include_last_month: bool = False, slugs: bool = True) -> DataFrame:
    """Daily activity of the guidance series on month-aligned calendars, zero-filled.

    A series runs from the first day of the month of its first line up to the
    day before the first day of the month of its last line (or through its
    last line's month end with ``include_last_month``). Without ``slugs``,
    series_id is the country exactly as stored.
    """
    # Bounded by series x days and read twice (top earners, calendar rows).
    return activity_collection(materialize(S.daily_activity(lines)), k, include_last_month, slugs)


def activity_collection(activity: DataFrame, k: int = 10, include_last_month: bool = False, slugs: bool = True) -> DataFrame:
    """``series_collection`` from the daily activity of the lines, for jobs that need more than one."""
    ids = guidance_series_ids(activity, k)
    # At most k + 1 rows, so broadcasting the id table is bounded.
    picked = activity.join(F.broadcast(ids.withColumnRenamed("series_id", "_slug")),
                           activity["series_id"] == F.col("country"), "inner")
    picked = picked.withColumn("series_id", F.col("_slug" if slugs else "country")).drop("_slug", "country")
    spans = picked.groupBy("series_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    start = F.trunc("_lo", "month")
    stop = F.last_day("_hi") if include_last_month else F.date_sub(F.trunc("_hi", "month"), 1)
    spans = spans.where(stop >= start)
    grid = spans.select("series_id", F.explode(F.sequence(start, stop)).alias("date"))
    out = grid.join(picked, ["series_id", "date"], "left")
    zeros = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ACTIVITY_COLUMNS]
    return out.select("series_id", "date", *zeros, year_month("date").alias("year_month"),
                      F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def _frame(lo: int, hi: int) -> Window:
    return Window.partitionBy("series_id").orderBy(F.unix_date("date")).rangeBetween(lo, hi)


def window_features(collection: DataFrame) -> DataFrame:
    """Seven features and the 30-day target ``y`` for every series day.

    previous_n sums revenue over d-n .. d-1; previous_year over d-365 .. d-336;
    recent_* average the rows in d-30 .. d-1; y sums d .. d+29. Empty windows
    give 0 (y is partial near the end).
    """
    rev = F.col("revenue")

    def total(lo: int, hi: int) -> Column:
        return F.coalesce(F.sum(rev).over(_frame(lo, hi)).cast("double"), F.lit(0.0))

    def mean(col: str) -> Column:
        return F.coalesce(F.avg(F.col(col).cast("double")).over(_frame(-30, -1)), F.lit(0.0))

    return collection.select(
        "series_id", "date",
        total(-7, -1).alias("previous_7"), total(-14, -1).alias("previous_14"),
        total(-28, -1).alias("previous_28"), total(-70, -1).alias("previous_70"),
        total(-365, -336).alias("previous_year"),
        mean("unique_invoices").alias("recent_invoices"), mean("total_views").alias("recent_views"),
        total(0, 29).alias("y"))


def feature_sum() -> Column:
    out = F.lit(0.0)
    for f in FEATURES:
        out = out + F.col(f)
    return out


def scoring_features(collection: DataFrame) -> DataFrame:
    """Feature rows whose seven features sum to more than 0."""
    return window_features(collection).where(feature_sum() > 0)


def feature_matrix(collection: DataFrame, tail_days: int = 30) -> DataFrame:
    """Training rows: scoring rows without each series' last ``tail_days`` rows,
    whose targets would reach past the end of the data."""
    kept = scoring_features(collection)
    last_first = Window.partitionBy("series_id").orderBy(F.desc("date"))
    return kept.withColumn("_r", F.row_number().over(last_first)).where(F.col("_r") > tail_days).drop("_r")


def lag_matrix(dense: DataFrame, hi: Column, n_lags: int = 5, value_col: str = "revenue",
               extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the previous ``n_lags`` values predicting the next, plus one scoring row.

    ``lags`` runs oldest day first; with ``extra_cols`` each day contributes
    ``value_col`` and then every extra column, flattened day by day. The
    target is ``value_col`` on the row's day. The scoring row of each series
    is dated ``hi`` + 1, holds the last ``n_lags`` days and a null target.
    """
    cols = (value_col, *extra_cols)
    keys = dense.select("series_id").distinct()
    scoring = keys.select("series_id", F.date_add(hi, 1).alias("date"),
                          *[F.lit(None).cast("double").alias(f"_v{i}") for i in range(len(cols))])
    rows = dense.select("series_id", "date", *[F.col(c).cast("double").alias(f"_v{i}")
                                               for i, c in enumerate(cols)]).unionByName(scoring)
    w = Window.partitionBy("series_id").orderBy("date")
    lags = F.array(*[F.lag(f"_v{i}", k).over(w) for k in range(n_lags, 0, -1) for i in range(len(cols))])
    out = rows.select("series_id", "date", lags.alias("lags"), F.col("_v0").alias("target"),
                      F.row_number().over(w).alias("_r"))
    return out.where(F.col("_r") > n_lags).drop("_r")


def standardize(features: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """Centre and scale each feature per series by its population deviation; 0 when constant."""
    per_series = Window.partitionBy("series_id")
    out = features
    for c in cols:
        sd = F.stddev_pop(c).over(per_series)
        z = F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - F.avg(c).over(per_series)) / sd)
        out = out.withColumn(c, z)
    return out


def _seeded_rank(seed: int) -> Column:
    order = F.xxhash64(F.col("series_id"), F.col("date"), F.lit(seed))
    return F.row_number().over(Window.partitionBy("series_id").orderBy(order, "date"))


def sample_rows(features: DataFrame, fraction: float = 0.3, seed: int = 0) -> DataFrame:
    """Exactly round-half-even(fraction x n) rows of each series, without replacement."""
    n = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    ranked = features.withColumn("_n", n).withColumn("_r", _seeded_rank(seed))
    return ranked.where(F.col("_r") <= F.bround(F.col("_n") * fraction, 0)).drop("_n", "_r")


def split_rows(features: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """(series_id, date, split): ceil(test_fraction x n) shuffled rows per series are test."""
    n = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    ranked = features.withColumn("_n", n).withColumn("_r", _seeded_rank(seed))
    split = F.when(F.col("_r") <= F.ceil(F.col("_n") * test_fraction), F.lit("test")).otherwise(F.lit("train"))
    return ranked.select("series_id", "date", split.alias("split"))
