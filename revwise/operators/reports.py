"""Exploratory reports over invoice lines: rankings, shares, pivots, resamples.

Every report first aggregates lines (partial aggregation map-side), so later
steps see one row per stream, country or period. Country-level tables are
bounded by the number of countries and may be ranked in one window; stream
tables are ranked with the distributed ``global_row_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwise.functions.columns import ALL_SERIES, clean_invoice, count_sum, line_date, money_sum, week_end
from revwise.operators.ranking import global_row_number, small_row_number
from revwise.operators.series import with_date
from revwise.session import materialize

OTHER_COUNTRIES = "other countries"


def views_by_stream(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("stream_id").agg(count_sum("times_viewed").alias("views"))
    return global_row_number(agg, [F.desc("views"), F.asc("stream_id")]).select(
        "stream_id", "views", "rank")


def revenue_by_stream(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("stream_id").agg(money_sum("price").alias("revenue"))
    return global_row_number(agg, [F.desc("revenue"), F.asc("stream_id")]).select(
        "stream_id", "revenue", "rank")


def streams_per_country(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("country").agg(F.count_distinct("stream_id").alias("n_streams"))
    return small_row_number(agg, [F.desc("n_streams"), F.asc("country")])


def country_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("country").agg(money_sum("price").alias("revenue"),
                                        count_sum("times_viewed").alias("views"))


def totals_by_country(lines: DataFrame) -> DataFrame:
    return small_row_number(country_totals(lines), [F.desc("revenue"), F.asc("country")])


def top_countries(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` top earners; Spark plans the sort and limit as a distributed top-k."""
    top = country_totals(lines).orderBy(F.desc("revenue"), F.asc("country")).limit(k)
    return small_row_number(top, [F.desc("revenue"), F.asc("country")]).select(
        "rank", "country", "revenue")


def top_bottom_countries(lines: DataFrame, k: int = 5) -> DataFrame:
    totals = materialize(country_totals(lines))
    top = small_row_number(totals.orderBy(F.desc("revenue"), F.asc("country")).limit(k),
                           [F.desc("revenue"), F.asc("country")])
    bottom = small_row_number(totals.orderBy(F.asc("revenue"), F.asc("country")).limit(k),
                              [F.asc("revenue"), F.asc("country")])
    return (top.select(F.lit("top").alias("group"), "rank", "country", "revenue")
            .unionByName(bottom.select(F.lit("bottom").alias("group"), "rank", "country", "revenue")))


def focus_vs_rest(lines: DataFrame, focus: str | Column | None = None) -> DataFrame:
    """The focus country (default: the top earner) against all other countries.

    ``share_pct`` is 100 x revenue / total, rounded half to even to one
    decimal; null when the total is 0. Both rows are there even when no other
    country has lines; a table without lines gives none.
    """
    totals = materialize(country_totals(lines))
    if focus is None:
        focus_col = (totals.orderBy(F.desc("revenue"), F.asc("country")).limit(1)
                     .select("country").scalar())
    else:
        focus_col = F.lit(focus) if isinstance(focus, str) else focus
    marked = totals.withColumn("focus", focus_col).withColumn(
        "own", F.coalesce(F.col("country") == F.col("focus"), F.lit(False)))

    def side(name: Column, own: Column) -> Column:
        return F.struct(name.alias("group"), money_sum(F.when(own, F.col("revenue"))).alias("revenue"),
                        count_sum(F.when(own, F.col("views"))).alias("views"))

    both = F.array(side(F.max("focus"), F.col("own")), side(F.lit(OTHER_COUNTRIES), ~F.col("own")))
    two = marked.groupBy("focus").agg(both.alias("sides")).select(F.inline("sides"))
    total = totals.select(F.sum("revenue")).scalar()
    share = F.when(total != 0, F.bround(F.col("revenue").cast("double") * 100.0 / total.cast("double"), 1))
    return two.select("group", "revenue", "views", share.alias("share_pct"))


def distinct_names(countries: list[str | None], taken: tuple[str, ...] = ("month_end",)) -> list[str]:
    """A column name for each country: its own text, numbered where another differs only by case."""
    names, used = [], {name.lower() for name in taken}
    for country in countries:
        base = name = "null" if country is None else country
        number = 1
        while name.lower() in used:
            number += 1
            name = f"{base} ({number})"
        used.add(name.lower())
        names.append(name)
    return names


def monthly_country_pivot(lines: DataFrame, countries: list[str | None]) -> DataFrame:
    """Month end x country matrix of revenue; null where a cell has no lines.

    ``countries`` lists the pivot columns (the distinct countries, bounded by
    the country list); the cells come from one aggregation per (month, country).
    Spark compares column names without regard to case, so of ``Germany`` and
    ``germany`` the later one in the list is named ``germany (2)``.
    """
    cells = (lines.select(F.last_day(line_date()).alias("month_end"), "country", "price")
             .groupBy("month_end", "country").agg(money_sum("price").alias("revenue")))
    names = distinct_names(countries)
    return cells.groupBy("month_end").agg(*(
        F.max(F.when(F.col("country").eqNullSafe(F.lit(country)), F.col("revenue"))).alias(name)
        for country, name in zip(countries, names, strict=True)))


def _periods(lines: DataFrame, label: Column) -> tuple[DataFrame, Column, Column]:
    dated = lines.select(label.alias("period"), "price", "times_viewed")
    agg = materialize(dated.groupBy("period").agg(money_sum("price").alias("revenue"),
                                                  count_sum("times_viewed").alias("views")))
    lo = agg.select(F.min("period")).scalar()
    hi = agg.select(F.max("period")).scalar()
    return agg, lo, hi


def resample(lines: DataFrame, freq: str) -> DataFrame:
    """Revenue and views per day, Sunday-labelled week or month end; empty periods 0."""
    d = line_date()
    if freq == "daily":
        label, step, name = d, F.expr("INTERVAL 1 DAY"), "date"
    elif freq == "weekly":
        label, step, name = week_end(d), F.expr("INTERVAL 7 DAY"), "week_end"
    elif freq == "monthly":
        label, step, name = F.last_day(d), None, "month_end"
    else:
        raise ValueError(f"unknown frequency {freq!r}")
    agg, lo, hi = _periods(lines, label)
    if freq == "monthly":
        calendar = agg.sparkSession.range(1).select(
            F.explode(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"),
                                 F.expr("INTERVAL 1 MONTH"))).alias("m"))
        calendar = calendar.select(F.last_day("m").alias("period"))
    else:
        calendar = agg.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, step)).alias("period"))
    out = calendar.join(agg, "period", "left")
    return out.select(F.col("period").alias(name),
                      F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                      F.coalesce("views", F.lit(0)).cast("bigint").alias("views"))


def weekly_country_revenue(lines: DataFrame) -> DataFrame:
    """Every exact country on every week of the shared Sunday-labelled calendar."""
    agg = (lines.select("country", week_end(line_date()).alias("week_end"), "price", "times_viewed")
           .groupBy("country", "week_end")
           .agg(money_sum("price").alias("revenue"), count_sum("times_viewed").alias("views")))
    agg = materialize(agg)
    lo = agg.select(F.min("week_end")).scalar()
    hi = agg.select(F.max("week_end")).scalar()
    keys = agg.select("country").distinct()
    grid = keys.select("country", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAY"))).alias("week_end"))
    out = grid.join(agg, ["country", "week_end"], "left")
    return out.select("country", "week_end",
                      F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                      F.coalesce("views", F.lit(0)).cast("bigint").alias("views"))


def price_within(lines: DataFrame, lo: float = 0, hi: float = 2000) -> DataFrame:
    """Lines priced within [lo, hi], both inclusive; null prices dropped."""
    return lines.where(F.col("price").between(F.lit(lo), F.lit(hi)))


def lines_by_date(lines: DataFrame) -> DataFrame:
    """All lines numbered from 0 in the order of their dates.

    Lines of one date are ordered by a hash of all their columns, so that a busy
    day spreads over several tasks of the sort.
    """
    dated = lines.select(line_date().alias("date"), *[c for c in lines.columns if c not in ("year", "month", "day")])
    return global_row_number(dated, [F.asc("date"), F.xxhash64(*dated.columns)], "line_no", first=0, kind="long")


def cancellation_totals(lines: DataFrame) -> DataFrame:
    """Daily revenue per country, with cancellations moved to the day of the sale that they reverse.

    A line whose invoice starts with C is a cancellation. Its sale is the invoice named by
    the rest's digits, of any country; the cancellation counts on the sale's first day if
    that is before its own. Returns series_id, date, booked (sums by the lines' own dates),
    kept (by the dates on which they count) and unmatched (cancellations without a sale).
    Cancellations and sales shrink to one row per day and invoice before they meet.
    """
    dated = with_date(lines).select("country", "date", "invoice", "price")
    is_cancelled = F.col("invoice").startswith("C")
    booked = dated.groupBy("country", "date").agg(money_sum("price").alias("booked"))
    cancelled = (dated.where(is_cancelled).groupBy("country", "date", clean_invoice("invoice").alias("sale"))
                 .agg(money_sum("price").alias("amount")))
    sales = dated.where(F.col("invoice").rlike("^[0-9]+$")).groupBy(F.col("invoice").alias("sale")).agg(F.min("date").alias("sold"))
    matched = cancelled.join(sales, "sale", "left")
    none, amount = F.lit(0).cast("decimal(28,2)"), F.col("amount")
    moves = F.when(F.col("sold") < F.col("date"), F.array(F.struct("date", (-amount).alias("kept")), F.struct(F.col("sold").alias("date"), amount.alias("kept"))))
    parts = [booked.select("country", "date", "booked", F.col("booked").alias("kept"), none.alias("unmatched")),
             matched.select("country", F.inline(moves)).select("country", "date", none, "kept", none),
             matched.where("sold IS NULL").select("country", "date", none, none, "amount")]
    both = parts[0].union(parts[1]).union(parts[2]).withColumn("series_id", F.explode(F.array("country", F.lit(ALL_SERIES))))
    return both.groupBy("series_id", "date").agg(*(money_sum(c).alias(c) for c in ("booked", "kept", "unmatched")))
