"""Ingestion, daily store and log jobs against their DuckDB statements, plus fixtures."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import pytest
from revwise.sources import store as ST


def _records(spark, files):
    rows = [(name, i, json.dumps(rec) if isinstance(rec, dict) else rec)
            for name, recs in files.items() for i, rec in enumerate(recs)]
    return spark.createDataFrame(rows, "file_name string, record_no bigint, record string")


CANON = {"country": "Belgium", "customer_id": 1, "day": 6, "invoice": "100", "month": 1,
         "price": 10.0, "stream_id": "A", "times_viewed": 1, "year": 2019}
ALIASED = {"country": "United Kingdom", "customer_id": None, "day": "07", "invoice": 101,
           "month": "1", "total_price": 2500, "StreamID": "A", "TimesViewed": 3, "year": "2019"}


def test_store_append_twice_reads_once_and_reports_conflicts(spark, scratch):
    rows = [("2019-01-06", "Belgium", "6.00", 3), ("2019-01-07", "France", "1.00", 1)]
    daily = spark.createDataFrame(rows, "date string, country string, price string, times_viewed bigint")
    store = f"{scratch}/store"
    ST.write_daily_store(daily, store, reset=True)
    clash = spark.createDataFrame([("2019-01-06", "Belgium", "7.00", 3)], daily.schema)
    ST.write_daily_store(daily, store)
    ST.write_daily_store(clash, store)
    clean, conflicts = ST.read_daily_store(spark, store)
    assert [r.country for r in clean.collect()] == ["France"]
    assert conflicts.count() == 2


# Log lines below are made up for the test.
TRAIN_LINES = [
    "unique_id,timestamp,country,entry_date,runtime,model_version\r\r",
    "u1,Tue Oct  1 00:02:44 2024,all,2024-09-30,2.5,1.1\r\r",
    "u2,Sat Mar 11 08:15:09 2023,Norway,2023-02-07,17.25,31.5,0.4,0.9\r\r",
    "u3,Tue Oct  1 00:0\r\r",
    "",
]


def test_an_interrupted_reset_keeps_the_store(spark, scratch):
    days = spark.createDataFrame([(dt.date(2024, 1, d), "Norway", Decimal(d), d) for d in (1, 2, 3)],
                                 "date date, country string, price decimal(28,2), times_viewed long")
    ST.write_daily_store(days.where("times_viewed < 3"), f"{scratch}/store", reset=True)
    os.makedirs(f"{scratch}/store/gen=000002/_temporary")  # as a reset leaves it when its job is stopped
    assert ST.read_daily_store(spark, f"{scratch}/store")[0].count() == 2
    ST.write_daily_store(days.where("times_viewed = 3"), f"{scratch}/store")
    assert ST.read_daily_store(spark, f"{scratch}/store")[0].count() == 3
