"""Report, series and activity jobs against their DuckDB statements, plus hand fixtures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from revwise.operators import reports as R
from revwise.operators import series as S
from revwise.plans import reports as P

CASES = [
    (P.views_by_stream, P.VIEWS_BY_STREAM_SQL, ["stream_id"]),
    (P.revenue_by_stream, P.REVENUE_BY_STREAM_SQL, ["stream_id"]),
    (P.streams_per_country, P.STREAMS_PER_COUNTRY_SQL, ["country"]),
    (P.totals_by_country, P.TOTALS_BY_COUNTRY_SQL, ["country"]),
    (P.top_countries, P.TOP_COUNTRIES_SQL, ["rank"]),
    (P.top_bottom_countries, P.TOP_BOTTOM_COUNTRIES_SQL, ["group", "rank"]),
    (P.focus_vs_rest, P.FOCUS_VS_REST_SQL, ["group"]),
    (P.resample_monthly, P.RESAMPLE_MONTHLY_SQL, ["month_end"]),
    (P.resample_weekly, P.RESAMPLE_WEEKLY_SQL, ["week_end"]),
    (P.resample_daily, P.RESAMPLE_DAILY_SQL, ["date"]),
    (P.weekly_country_revenue, P.WEEKLY_COUNTRY_REVENUE_SQL, ["country", "week_end"]),
    (P.dated_lines, P.DATED_LINES_SQL, None),
    (P.filter_price_outliers, P.FILTER_PRICE_OUTLIERS_SQL, None),
    (P.dense_daily_series, P.DENSE_DAILY_SERIES_SQL, ["series_id", "date"]),
    (P.daily_activity, P.DAILY_ACTIVITY_SQL, ["series_id", "date"]),
    (P.monthly_country_activity, P.MONTHLY_COUNTRY_ACTIVITY_SQL, ["series_id", "year_month"]),
    (P.views_and_later_revenue, P.VIEWS_AND_LATER_REVENUE_SQL, ["series_id", "lag"]),
    (P.net_cancellations, P.NET_CANCELLATIONS_SQL, ["series_id", "date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql, key):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, sf_odd, job, sql, key):
    assert_same(job(spark, sf_odd), duck(sf_odd), sql, key)


LINE_SCHEMA = ("country string, customer_id bigint, invoice string, price decimal(18,2), "
               "stream_id string, times_viewed bigint, year int, month int, day int")


@pytest.fixture()
def four_lines(spark):
    rows = [
        ("Belgium", 1, "100", Decimal("10.00"), "A", 1, 2019, 1, 6),
        ("Belgium", 1, "C100", Decimal("-4.00"), "B", 2, 2019, 1, 6),
        ("United Kingdom", None, "101", Decimal("2500.00"), "A", 3, 2019, 1, 7),
        ("United Kingdom", 2, "102", Decimal("20.00"), "A", 4, 2019, 3, 15),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_price_filter_keeps_first_and_last(four_lines):
    kept = R.price_within(four_lines).orderBy("price").collect()
    assert [r.invoice for r in kept] == ["100", "102"]


def test_activity_on_the_sunday(four_lines):
    row = S.daily_activity(four_lines).where("series_id = 'Belgium'").collect()[0]
    assert (row.purchases, row.unique_invoices, row.unique_streams, row.total_views) == (2, 1, 2, 3)
    assert row.revenue == Decimal("6.00")


def test_stream_rankings(four_lines):
    views = {r.stream_id: r.views for r in R.views_by_stream(four_lines).collect()}
    revenue = {r.stream_id: r.revenue for r in R.revenue_by_stream(four_lines).collect()}
    assert views == {"A": 8, "B": 2}
    assert revenue == {"A": Decimal("2530.00"), "B": Decimal("-4.00")}


def test_focus_share(four_lines):
    rows = {r.group: r for r in R.focus_vs_rest(four_lines).collect()}
    assert rows["United Kingdom"].revenue == Decimal("2520.00")
    assert rows["United Kingdom"].share_pct == 99.8
    assert rows["other countries"].revenue == Decimal("6.00")


def test_pivot_has_no_february_and_null_cells(four_lines):
    rows = R.monthly_country_pivot(four_lines, ["Belgium", "United Kingdom"]).orderBy("month_end").collect()
    assert [r.month_end for r in rows] == [dt.date(2019, 1, 31), dt.date(2019, 3, 31)]
    assert rows[1]["Belgium"] is None


def test_pivot_gives_every_country_a_column(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/invoice_lines.parquet")
    more = lines.limit(1).select(*(F.lit("germany").alias(c) if c == "country" else F.col(c) for c in lines.columns))
    lines.union(more).union(more.withColumn("country", F.lit("Germany"))).write.parquet(f"{scratch}/invoice_lines.parquet")
    pivot = P.monthly_country_pivot(spark, scratch)
    countries = spark.read.parquet(f"{scratch}/invoice_lines.parquet").select("country").distinct().count()
    assert len({c.lower() for c in pivot.columns}) == len(pivot.columns) == countries + 1
    assert {"Germany", "germany (2)"} <= set(pivot.columns)
    pivot.write.parquet(f"{scratch}/pivot")


def test_activity_reads_the_lines_once(spark, sf_small):
    for job in (P.daily_activity, P.monthly_country_activity):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") <= 1


def test_monthly_and_weekly_resamples(four_lines):
    monthly = {r.month_end: r.revenue for r in R.resample(four_lines, "monthly").collect()}
    assert monthly == {dt.date(2019, 1, 31): Decimal("2506.00"), dt.date(2019, 2, 28): Decimal("0.00"),
                       dt.date(2019, 3, 31): Decimal("20.00")}
    weekly = {r.week_end: r.revenue for r in R.resample(four_lines, "weekly").collect()}
    assert len(weekly) == 11
    assert weekly[dt.date(2019, 1, 6)] == Decimal("6.00")
    assert weekly[dt.date(2019, 1, 13)] == Decimal("2500.00")
    assert weekly[dt.date(2019, 3, 17)] == Decimal("20.00")
    assert sum(weekly.values()) == Decimal("2526.00")


def test_dense_series_of_fixture(four_lines):
    dense = S.dense_daily_series(four_lines)
    assert dense.count() == 69 * 3
    assert dense.where("series_id = 'Belgium'").count() == 69


def test_ttest_on_monthly_totals(spark, sf_small):
    row = P.two_sample_ttest(spark, sf_small).collect()[0]
    assert 0.0 <= row.p_value <= 1.0
    assert row.df % 2 == 0


def test_approx_counts_within_five_percent(spark, sf_mid):
    exact = {r.country: r.n_streams for r in P.streams_per_country(spark, sf_mid).collect()}
    est = {r.country: r.n_streams for r in P.approx_streams_per_country(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_daily_activity_within_five_percent(spark, sf_mid):
    key = ["series_id", "date"]
    exact = {tuple(r[k] for k in key): r for r in P.daily_activity(spark, sf_mid).collect()}
    est = {tuple(r[k] for k in key): r for r in P.approx_daily_activity(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    for k, e in exact.items():
        a = est[k]
        assert (a.purchases, a.total_views, a.revenue) == (e.purchases, e.total_views, e.revenue)
        for c in ("unique_invoices", "unique_streams"):
            assert abs(a[c] - e[c]) <= 0.05 * e[c]


def test_top_streams_match_exact_ranking(spark, sf_mid):
    exact = P.views_by_stream(spark, sf_mid).where("rank <= 20").orderBy("rank").collect()
    top = P.approx_top_streams(spark, sf_mid).orderBy("rank").collect()
    assert len(top) == 20
    twentieth = exact[-1].views
    views = {r.stream_id: r.views for r in P.views_by_stream(spark, sf_mid).collect()}
    for r in top:
        assert abs(r.views - views[r.stream_id]) <= 0.01 * views[r.stream_id]
        assert views[r.stream_id] >= 0.99 * twentieth


def test_focus_gives_two_rows_for_a_single_country(four_lines):
    rows = {r.group: r for r in R.focus_vs_rest(four_lines.where("country = 'Belgium'")).collect()}
    assert set(rows) == {"Belgium", "other countries"}
    assert rows["other countries"].revenue == 0 and rows["other countries"].views == 0
    assert R.focus_vs_rest(four_lines.where("false")).isEmpty()


def test_lines_are_numbered_by_date(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/invoice_lines.parquet")
    rows = P.sort_by_date(spark, sf_small).orderBy("line_no").select("line_no", "date").collect()
    assert [r.line_no for r in rows] == list(range(lines.count()))
    assert all(a.date <= b.date for a, b in zip(rows, rows[1:]))


def test_cancellations_move_to_the_first_day_of_their_sale(spark):
    rows = [("Norway", 1, "7", "10", 5), ("Chile", 1, "7", "3", 4), ("Norway", 1, "C7", "-6", 9), ("Norway", 1, "C-7", None, 9),
            ("Norway", 1, "C8", "-2", 9), ("Norway", 1, "C", "-1", 9), ("Norway", 1, "C9", "-5", 6), ("Norway", 1, "9", "5", 8)]
    lines = spark.createDataFrame([(c, n, i, p and Decimal(p), "s", 1, 2024, 2, day) for c, n, i, p, day in rows], LINE_SCHEMA)
    got = {(r.series_id, r.date.day): tuple(map(int, (r.booked, r.kept, r.unmatched))) for r in R.cancellation_totals(lines).collect()}
    assert got["Norway", 9] == (-9, -3, -3) and got["Norway", 4] == (0, -6, 0) and got["Chile", 4] == (3, 3, 0)
    assert got["Norway", 6] == (-5, -5, 0)  # its sale is later
    assert got["all", 4] == (3, -3, 0) and sum(v[0] for k, v in got.items() if k[0] == "all") == sum(v[1] for k, v in got.items() if k[0] == "all")
