"""Cheap estimates for very large line tables.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches, as
``hll_sketch_agg``): each task folds its lines into one sketch per group and
only sketches are shuffled, so a group holding a third of all lines costs one
sketch, not a third of the data. Country sketches are unioned
(``hll_union_agg``) into the ``all`` series, so the total needs no second pass
over the lines. With ``lg_k`` = 14 the relative standard error of large
counts is about 0.8%; small sets are kept as exact hash lists inside the
sketch, so a dozen values count as a dozen.

Top streams use Spark's distributed top-k: partial sums per stream, then each
partition keeps only its best k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwise.functions.columns import ALL_SERIES, clean_invoice, count_sum, money_sum
from revwise.operators.ranking import small_row_number
from revwise.operators.series import with_date

LG_K = 14


def approx_streams_per_country(lines: DataFrame, lg_k: int = LG_K) -> DataFrame:
    sketches = lines.groupBy("country").agg(F.hll_sketch_agg("stream_id", lg_k).alias("_s"))
    return sketches.select("country", F.hll_sketch_estimate("_s").cast("bigint").alias("n_streams"))


def approx_daily_activity(lines: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Daily activity per series with sketched distinct invoice and stream counts."""
    base = with_date(lines).select("country", "date", clean_invoice().alias("clean_invoice"), "stream_id",
                                   "times_viewed", "price")
    per_country = base.groupBy(F.col("country").alias("series_id"), "date").agg(
        F.count(F.lit(1)).alias("purchases"), count_sum("times_viewed").alias("total_views"),
        money_sum("price").alias("revenue"),
        F.hll_sketch_agg("clean_invoice", lg_k).alias("_inv"), F.hll_sketch_agg("stream_id", lg_k).alias("_str"))
    total = per_country.groupBy("date").agg(
        F.sum("purchases").alias("purchases"), count_sum("total_views").alias("total_views"),
        money_sum("revenue").alias("revenue"),
        F.hll_union_agg("_inv").alias("_inv"), F.hll_union_agg("_str").alias("_str"))
    total = total.select(F.lit(ALL_SERIES).alias("series_id"), "date", "purchases", "total_views", "revenue",
                         "_inv", "_str")
    both = per_country.unionByName(total)
    return both.select("series_id", "date", F.col("purchases").cast("bigint").alias("purchases"),
                       F.hll_sketch_estimate("_inv").cast("bigint").alias("unique_invoices"),
                       F.hll_sketch_estimate("_str").cast("bigint").alias("unique_streams"),
                       "total_views", "revenue")


def top_streams(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed streams, ranked 1..k, ties by stream id."""
    views = lines.groupBy("stream_id").agg(count_sum("times_viewed").alias("views"))
    top = views.orderBy(F.desc("views"), F.asc("stream_id")).limit(k)
    return small_row_number(top, [F.desc("views"), F.asc("stream_id")]).select("rank", "stream_id", "views")
